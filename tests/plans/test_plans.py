import threading
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lakeloom import configure
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.inspection import scale_hazards
from lakeloom.plans.lineage import (
    CHECKPOINT_DIR_KEY,
    cached,
    materialize,
    create_scratch_dir,
    get_checkpoint_dir,
    stored,
)
from lakeloom.plans.metrics import observe_metrics
from tests.events import recorded
from tests.support import SimulatedCrash, collect_rows, settings


def test_materialize_writes_to_checkpoint_dir_and_observes_metrics_once(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df, observation = observe_metrics(
        spark.range(5).selectExpr("uuid() AS id"), count=F.count("*")
    )
    materialized_df = materialize(df)
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert collect_rows(materialized_df) == collect_rows(materialized_df)
    assert observation.get == {"count": 5}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "work")
    second_dir = create_scratch_dir(spark, "work")
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_spark)


def test_cache_is_released_after_failure(spark):
    df = spark.range(3)
    with pytest.raises(SimulatedCrash), cached(df):
        with cached(df):
            pass
        assert df.is_cached
        raise SimulatedCrash
    assert not df.is_cached


def test_steps_run_concurrently_and_all_finish_before_failure_is_raised(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def fail():
        barrier.wait()
        raise SimulatedCrash

    def succeed():
        barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, succeed)
    assert results == [3]


def test_scale_hazards_detects_cross_join_and_single_partition(spark):
    df = spark.range(3)
    assert scale_hazards(df.join(df, "id")) == []
    assert scale_hazards(df.crossJoin(df).coalesce(1)) == [
        "joins without a key",
        "squeezes all rows into one task",
    ]


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    skew_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    tz_key = "spark.sql.session.timeZone"
    with settings(spark, {skew_key: "9", tz_key: "Asia/Tokyo"}):
        configure(spark)
        assert (spark.conf.get(skew_key), spark.conf.get(tz_key)) == ("9", "UTC")


def test_upstream_hazard_is_detected_in_executed_plans(spark):
    with recorded(spark) as events:
        result_df = stored(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert result_df.count() == 9 and scale_hazards(result_df) == []
    assert ["joins without a key"] in map(scale_hazards, events.plans())
