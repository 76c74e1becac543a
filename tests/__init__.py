"""Tests for boxmine."""

import os

# The brute-force references multiply many tiny matrices; extra threads only compete with Spark.
os.environ.setdefault("OMP_NUM_THREADS", "1")
