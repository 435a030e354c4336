"""Tests for automatic tuning of Spark settings."""

from loanloom import tuning
from loanloom.sinks.folders import size_in_bytes

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_default_settings_respect_session_config_and_are_reverted_on_exit(spark):
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with tuning.default_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "99", unset_key: "99"}
    ):
        assert (spark.conf.get(SHUFFLE_PARTITIONS_KEY), spark.conf.get(unset_key)) == (
            original_value,
            "99",
        )
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(unset_key, None),
    ) == (original_value, None)


def test_shuffle_partitions_scale_with_input_size(spark):
    partition_counts = [
        int(tuning.shuffle_settings(spark, size)[SHUFFLE_PARTITIONS_KEY])
        for size in (0, 2**40, 10**14)
    ]
    assert partition_counts == [
        spark.sparkContext.defaultParallelism,
        16_384,
        tuning.MAX_PARTITIONS,
    ]


def test_narrow_row_partitions_scale_with_row_count(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = [
        tuning.narrow_row_settings(spark, row_count)[config_key]
        for row_count in (0, 10**8, 10**9)
    ]
    assert partition_counts == [spark.conf.get(SHUFFLE_PARTITIONS_KEY), "201", "2001"]


def test_size_in_bytes_supports_files_directories_and_globs(spark, tmp_path):
    (tmp_path / "a.csv").write_text("123")
    (tmp_path / "b.txt").write_text("45")
    sizes = [
        size_in_bytes(spark, f"{tmp_path}/{name}")
        for name in ("", "b.txt", "*.csv", "none")
    ]
    assert sizes == [5, 2, 3, 0]
