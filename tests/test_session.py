"""Tests that the library respects the user's Spark session configuration."""

from __future__ import annotations

from pathlib import Path

from feedmill.scratch import materialize
from feedmill.session import partitions_fitted

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_temporarily_use_default_parallelism_only_if_unset(
    spark, configure
):
    configure({SHUFFLE_PARTITIONS_KEY: 200})
    with partitions_fitted(spark):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "200"
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    with partitions_fitted(spark):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(
            spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )
