"""Concurrent steps inherit the caller's settings and propagate their exceptions."""

import threading
import time

import pytest

from boxmine.files import Folder
from boxmine.operators.checkpoints import stage, staging_scope
from boxmine.session import run_concurrently


def test_step_runs_concurrently_and_inherits_local_properties_and_staging_scope(spark):
    barrier = threading.Barrier(2, timeout=60)
    captured = {}

    def step():
        barrier.wait()
        captured["team"] = spark.sparkContext.getLocalProperty("team")
        captured["file"] = stage(spark.range(1)).inputFiles()[0]

    spark.sparkContext.setLocalProperty("team", "design")
    with staging_scope(spark), run_concurrently(spark, step):
        barrier.wait()
    spark.sparkContext.setLocalProperty("team", None)
    assert captured["team"] == "design"
    assert not Folder(spark, captured["file"].rpartition("/")[0]).names()


def test_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), run_concurrently(spark, lambda: 1 / 0):
        pass


def test_waits_for_step_when_block_raises(spark):
    completed = []
    with pytest.raises(KeyError), run_concurrently(
        spark, lambda: completed.append(time.sleep(0.2))
    ):
        raise KeyError
    assert completed
