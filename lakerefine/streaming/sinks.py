"""Idempotent table sinks that let Spark safely retry a micro-batch after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from lakerefine.functions.columns import quote_identifiers
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.joins import can_broadcast, join_on
from lakerefine.sources.keyed_table import BatchStats, KeyedTable
from lakerefine.sources.scratch import staged
from lakerefine.sources.table import Table, AffectedPartitions

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class BatchPartitionedTable:
    """An append-only table partitioned by batch ID, so a retry overwrites its own partitions."""

    table: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> BatchPartitionedTable:
        schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        return cls(Table(spark, path, schema, (*partition_by, BATCH_ID)))

    @property
    def partition_by(self) -> tuple[str, ...]:
        """The partition columns, excluding the batch ID."""
        return self.table.partition_by[:-1]

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.table.replace_partitions(
            df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        )

    def read(
        self, before: int | None = None, partitions: AffectedPartitions = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` and batch IDs below ``before``."""
        df = self.table.read()
        if partitions is not None and self.partition_by:
            all_batches_table = replace(self.table, partition_by=self.partition_by)
            df = df.filter(all_batches_table.within(partitions))
        return (df if before is None else df.filter(F.col(BATCH_ID) < before)).drop(
            BATCH_ID
        )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    order_by: Sequence[str],
    checkpoint: str,
    then: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Upsert each key's highest-ranked row by ``order_by``, regardless of arrival order.

    The table is the only state, so no row is dropped for arriving late. The optional ``then``
    callback runs after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_if_greater(batch_df, order_by)
        if then is not None:
            then()

    return for_each_batch(stream_df, process_batch, checkpoint)


def deduplicate_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    output_table: BatchPartitionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Append one row per key on first arrival, dropping duplicates however late they arrive.

    The output table serves as the deduplication state. ``dropDuplicates`` would also keep every key
    in the state store and shuffle all duplicates of a hot key to one task. Any partition columns of
    ``output_table`` must be derived from the key, as each batch only scans its own partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("_seen", F.lit(False))
        if output_table.table.exists():
            emitted_keys_df = _read_emitted_keys(
                batch_df, batch_id, keys, output_table
            ).withColumn("_seen", F.lit(True))
            df = df.unionByName(emitted_keys_df, allowMissingColumns=True)
        output_table.write(
            dedupe(df, keys, ["_seen"]).filter("NOT _seen").drop("_seen"), batch_id
        )

    return for_each_batch(stream_df, process_batch, checkpoint)


def upsert_aggregates(
    aggregates_df: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the changed groups of a streaming aggregation after each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as updates_df:
            table.upsert(updates_df, check_keys=False)

    return for_each_batch(aggregates_df, process_batch, checkpoint, "update")


def overwrite_aggregates(
    aggregates_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Overwrite a table with a small streaming aggregation's full result after each micro-batch."""
    return for_each_batch(
        aggregates_df,
        lambda batch_df, _: table.overwrite(batch_df),
        checkpoint,
        "complete",
    )


def _read_emitted_keys(
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    output_table: BatchPartitionedTable,
) -> DataFrame:
    """Return the batch's previously emitted keys. The result may include other emitted keys."""
    batch_stats = BatchStats.of(batch_df, keys, output_table.partition_by)
    emitted_keys_df = output_table.read(batch_id, batch_stats.partitions).select(
        quote_identifiers(keys)
    )
    if not can_broadcast(batch_df.sparkSession, batch_stats.key_bytes):
        return emitted_keys_df
    return join_on(
        emitted_keys_df,
        F.broadcast(batch_df.select(quote_identifiers(keys))),
        keys,
        "left_semi",
    )
