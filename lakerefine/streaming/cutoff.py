"""Daily totals that are finalized after a cutoff, with late rows routed to a separate table.

A Spark watermark would drop late rows silently and would depend on micro-batch boundaries. Here
lateness depends only on the data: a row is late if its event date is more than ``open_days`` before
the latest event date in earlier deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakerefine.concurrency import run_concurrently
from lakerefine.streaming.sinks import BatchPartitionedTable, for_each_batch

_LEDGER_SCHEMA = (
    "delivery date, date date, on_time_rows bigint, late_rows bigint, revenue double"
)


@dataclass(frozen=True)
class DailyCutoffProcessor:
    """Maintains the ledger and late-row tables under ``root`` for a stream with ``schema``.

    Deliveries must arrive in order, but may span several micro-batches or share one. Every row must
    have an event time and a delivery date.
    """

    spark: SparkSession
    root: str
    schema: StructType
    time_column: str
    delivery_column: str
    amount_column: str
    open_days: int = 14

    @cached_property
    def ledger(self) -> BatchPartitionedTable:
        """Append-only table of each micro-batch's contribution to the daily totals."""
        return BatchPartitionedTable.at(
            self.spark, f"{self.root}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )

    @cached_property
    def late_rows(self) -> BatchPartitionedTable:
        return BatchPartitionedTable.at(
            self.spark, f"{self.root}/late_rows", self.schema
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.apply, f"{self.root}/checkpoint")

    def totals(self) -> DataFrame:
        """Return ``on_time_rows``, ``late_rows`` and on-time ``revenue`` per ``date``."""
        sums = [
            F.sum(name).alias(name) for name in ("on_time_rows", "late_rows", "revenue")
        ]
        return self.ledger.read().groupBy("date").agg(*sums)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = F.col(self.delivery_column).alias("delivery")
        event_date = F.to_date(self.time_column).alias("date")
        history_df = self.ledger.read(before=batch_id).select("delivery", "date")
        is_late = F.lit(False)
        for delivery_date, watermark in _get_delivery_watermarks(
            history_df, batch_df.select(delivery, event_date)
        ):
            is_before_cutoff = F.col(self.time_column) < str(
                watermark - timedelta(days=self.open_days)
            )
            is_late |= (F.col(self.delivery_column) == delivery_date) & is_before_cutoff

        ledger_df = batch_df.groupBy(delivery, event_date).agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.sum(F.when(~is_late, F.col(self.amount_column)))
            .cast("double")
            .alias("revenue"),
        )
        writes = [(self.ledger, ledger_df), (self.late_rows, batch_df.filter(is_late))]
        run_concurrently(
            self.spark, lambda write: write[0].write(write[1], batch_id), writes
        )


def _get_delivery_watermarks(
    history_df: DataFrame, batch_df: DataFrame
) -> list[tuple[date, date]]:
    """Pair each delivery in the batch with the latest event date of earlier deliveries, if any."""
    dates_df = history_df.withColumn("new", F.lit(False)).unionByName(
        batch_df.withColumn("new", F.lit(True))
    )
    delivery_stats = sorted(
        dates_df.groupBy("delivery").agg(F.max("date"), F.bool_or("new")).collect()
    )
    running_max = accumulate((max_date for _, max_date, _ in delivery_stats), max)
    return [
        (delivery, watermark)
        for (delivery, _, in_batch), watermark in zip(delivery_stats[1:], running_max)
        if in_batch
    ]
