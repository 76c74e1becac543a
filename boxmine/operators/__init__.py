"""DataFrame-to-DataFrame transformations.

Operators that reuse a result or adapt to its size checkpoint it, so calling them starts Spark jobs.
"""
