"""Test that job-specific config overrides do not leak into the caller's Spark session."""

import pytest

from lakerefine.sources.files import OPEN_COST_SETTING, packed_by_size
from lakerefine.streaming.files import read_file_stream, start
from tests.support import settings


def test_shuffle_partitions_are_restored_while_stream_is_active(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    counts_df = (
        read_file_stream(spark, f"{tmp_path}/inbox", "id long").groupBy("id").count()
    )
    writer = counts_df.writeStream.format("noop").outputMode("update")
    query = start(
        writer.option("checkpointLocation", f"{tmp_path}/checkpoint"), state_stores=2
    )
    try:
        assert query.isActive and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        query.stop()


def test_file_open_cost_is_restored_after_failure(spark):
    with pytest.raises(OSError, match="made-up failure"), packed_by_size(spark):
        assert spark.conf.get(OPEN_COST_SETTING, None) is not None
        raise OSError("made-up failure")
    assert spark.conf.get(OPEN_COST_SETTING, None) is None


def test_file_open_cost_override_persists_after_nested_context_exits(spark):
    with packed_by_size(spark):
        with packed_by_size(spark):
            reduced_cost = spark.conf.get(OPEN_COST_SETTING)
        assert spark.conf.get(OPEN_COST_SETTING, None) == reduced_cost


def test_user_configured_file_open_cost_is_preserved(spark):
    with settings(spark, {OPEN_COST_SETTING: "1m"}):
        with packed_by_size(spark):
            assert spark.conf.get(OPEN_COST_SETTING) == "1m"
        assert spark.conf.get(OPEN_COST_SETTING) == "1m"
