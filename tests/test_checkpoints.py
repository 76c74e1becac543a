"""Tests that checkpoint cleanup removes only the intermediate results that are no longer needed."""

from pathlib import Path

import pytest

from boxmine.operators import checkpoints


@pytest.fixture
def new_folders(spark):
    """Return a function that lists checkpoint data directories created since the test started."""

    def list_data_dirs():
        checkpoint_dir = Path(checkpoints.get_checkpoint_dir(spark))
        return {path.parent for path in checkpoint_dir.rglob("part-*")}

    initial_dirs = list_data_dirs()
    return lambda: list_data_dirs() - initial_dirs


def test_loop_state_retains_only_latest_checkpoint(spark, new_folders):
    state = checkpoints.LoopState(spark.range(3))
    for _ in range(3):
        state.advance(state.frame.selectExpr("id * 2 AS id"))
    assert [row.id for row in state.frame.collect()] == [0, 8, 16]
    assert len(new_folders()) == 1


def test_staging_scope_removes_only_its_own_data(spark, new_folders):
    existing_df = checkpoints.materialize(spark.range(3))
    with checkpoints.staging_scope(spark), checkpoints.staged(existing_df) as staged_df:
        checkpoints.stage(checkpoints.materialize(staged_df))
        assert len(new_folders()) == 4
    assert len(new_folders()) == 1 and existing_df.count() == 3


def test_write_once_retries_failed_write_and_skips_completed_write(spark, tmp_path):
    def write(expression):
        return checkpoints.write_once(
            spark, tmp_path, lambda: spark.range(1).selectExpr(expression)
        )

    with pytest.raises(Exception, match="on purpose"):
        write("int(raise_error('stopped on purpose')) AS n")
    assert write("1 AS n").collect() == write("2 AS n").collect() == [(1,)]
