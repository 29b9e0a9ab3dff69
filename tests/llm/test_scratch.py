from pathlib import Path

import pytest
from pyspark import TaskContext

from sparkbi.llm.scratch import Scratch


def lost_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("executor lost")


def test_scratch_survives_task_retry_and_cleans_up_checkpoint_dir_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError, match="stopped"), Scratch(
        spark, "trial"
    ) as scratch:
        assert (
            scratch.store(
                spark.range(0, 50, 1, 2).mapInArrow(lost_once, "id bigint")
            ).count()
            == 50
        )
        assert list(checkpoint_dir.glob("trial-*"))
        raise RuntimeError("stopped")
    assert (
        not list(checkpoint_dir.glob("trial-*")) and spark.conf.getAll == original_conf
    )
