"""Brute-force reference implementations, mirroring the module layout of ``boxmine.queries``.

Each function takes a ``ReferenceDataset`` and yields the expected rows for the query of that name.
"""
