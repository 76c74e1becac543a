"""Row-level functions.

Apart from ``sweep`` and ``forests``, these functions take and return Spark SQL expression strings
for use in ``selectExpr``, ``where`` and ``spark.sql``. A geometric expression has hundreds of
nodes; passing it as a string takes one Py4J call rather than a dozen calls per node.
"""
