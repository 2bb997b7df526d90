"""Test that streaming results are consistent across input order, batch boundaries and replays."""

from contextlib import nullcontext
from datetime import date, datetime
from itertools import accumulate, pairwise

import pytest

from lakerefine import KeyedTable, Lake
from lakerefine.sources.raw import append_raw
from lakerefine.streaming.cutoff import DailyCutoffProcessor
from lakerefine.streaming.files import run_available_now, read_file_stream
from lakerefine.streaming.sinks import (
    BatchPartitionedTable,
    deduplicate_stream,
    upsert_aggregates,
    upsert_stream,
)
from lakerefine.trips.common_sql import TRIP_KEY, RAW_WITH_UPDATES
from lakerefine.trips.data import (
    DELIVERY_DATE,
    LATEST_FIRST_ORDER,
    PICKUP,
    PLAN,
    TOTAL,
    TRIP_SCHEMA,
    VENDOR,
)
from lakerefine.trips.streams import stream_dedupe_trips
from tests.support import (
    assert_rows,
    connect_duckdb,
    trip,
    trips,
    collect_tuples,
    disable_broadcast_joins,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def test_out_of_order_delivery_does_not_overwrite_newer_rows(spark, inbox, tmp_path):
    bronze = Lake(spark, PLAN, str(tmp_path), TRIP_SCHEMA, null_safe=True).bronze
    stream_df = PLAN.dated(read_file_stream(spark, inbox, TRIP_SCHEMA))
    for total, day in ((1.0, date(2024, 4, 3)), (99.0, date(2024, 2, 2))):
        append_raw(
            trips(spark, *(trip(v, total=total, delivery_date=day) for v in (None, 1))),
            inbox,
        )
        run_available_now(
            upsert_stream(
                stream_df, bronze, LATEST_FIRST_ORDER, f"{tmp_path}/checkpoint"
            )
        )
    assert_rows(bronze.read().select(VENDOR, TOTAL), [(None, 1.0), (1, 1.0)])


def test_batch_replay_after_post_write_failure_is_idempotent(spark, inbox, tmp_path):
    class FailAfterWriteTable(BatchPartitionedTable):
        def write(self, df, batch_id):
            super().write(df, batch_id)
            raise OSError("lost before the commit")

    def run_stream(sink_cls):
        sink = sink_cls.at(spark, f"{tmp_path}/emitted", TRIP_SCHEMA)
        stream_df = read_file_stream(spark, inbox, TRIP_SCHEMA)
        run_available_now(
            deduplicate_stream(stream_df, PLAN.keys, sink, f"{tmp_path}/checkpoint")
        )
        return sink.read().select(VENDOR, TOTAL)

    append_raw(trips(spark, trip(None), trip(None)), inbox)
    run_stream(BatchPartitionedTable)
    append_raw(trips(spark, trip(None, total=99.0), trip(2)), inbox)
    with pytest.raises(Exception, match="lost before the commit"):
        run_stream(FailAfterWriteTable)
    assert_rows(run_stream(BatchPartitionedTable), [(None, 12.5), (2, 12.5)])


def test_late_row_updates_stored_aggregate_after_restart(spark, inbox, tmp_path):
    counts_df = read_file_stream(spark, inbox, TRIP_SCHEMA).groupBy(VENDOR).count()
    table = KeyedTable(
        spark, f"{tmp_path}/totals", counts_df.schema, keys=(VENDOR,), null_safe=True
    )
    for batch in ([trip(None), trip(1)], [trip(None, datetime(2001, 1, 1))]):
        append_raw(trips(spark, *batch), inbox)
        run_available_now(
            upsert_aggregates(counts_df, table, f"{tmp_path}/checkpoint"),
            state_stores=2,
        )
    assert_rows(table.read(), [(None, 2), (1, 1)])
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("broadcast", [True, False])
def test_stream_deduplication_emits_one_input_row_per_trip_key(
    spark, odd_tables, broadcast
):
    query = f"SELECT {TRIP_KEY}, total_amount, delivery_date FROM {RAW_WITH_UPDATES}"
    input_rows = connect_duckdb(odd_tables).sql(query).fetchall()
    with nullcontext() if broadcast else disable_broadcast_joins(spark):
        output_rows = collect_tuples(stream_dedupe_trips(spark, odd_tables))
    assert sorted(repr(row[:3]) for row in output_rows) == sorted(
        {repr(row[:3]) for row in input_rows}
    )
    assert set(map(repr, output_rows)) <= set(map(repr, input_rows))


@pytest.mark.parametrize("batch_sizes", [(5,), (1, 2, 2)])
def test_daily_cutoff_is_independent_of_batch_boundaries(spark, tmp_path, batch_sizes):
    arrivals = [(1, 20), (1, 1), (2, 30), (2, 6), (2, 5)]
    rows = [
        trip(
            pickup=datetime(2024, 1, pickup_day),
            delivery_date=date(2024, 2, delivery_day),
        )
        for delivery_day, pickup_day in arrivals
    ]
    processor = DailyCutoffProcessor(
        spark, str(tmp_path), TRIP_SCHEMA, PICKUP, DELIVERY_DATE, TOTAL
    )
    batches = list(enumerate(pairwise(accumulate(batch_sizes, initial=0))))
    for batch_id, (start, end) in [*batches, batches[-1]]:
        processor.apply(trips(spark, *rows[start:end]), batch_id)

    on_time_totals = [(date(2024, 1, day), 1, 0, 12.5) for day in (1, 6, 20, 30)]
    assert_rows(processor.totals(), [*on_time_totals, (date(2024, 1, 5), 0, 1, None)])
    assert_rows(processor.late_rows.read().select(PICKUP), [(datetime(2024, 1, 5),)])
