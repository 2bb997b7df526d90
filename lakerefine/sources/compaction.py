"""Compact partitions that have too many small files.

Each task in a load writes one file to every partition it has rows for. This avoids a shuffle, but
can leave a monthly partition holding only a few records with as many files as a full one.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lakerefine.functions.columns import key_hash, quote_identifiers
from lakerefine.sources.bucketed_table import BucketedTable
from lakerefine.sources.files import TASK_BYTES, list_files, written_as_they_come
from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.table import Partition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


def compact(
    table: KeyedTable, file_bytes: int = TARGET_FILE_BYTES, sort_bytes: int = TASK_BYTES
) -> set[Partition]:
    """Rewrite partitions with more than twice their target file count, and return them.

    Output files cover disjoint key ranges, so a filter on the first key column skips most of them.
    Keys are unique, so the ranges are balanced regardless of partition skew. Bucketed tables are
    skipped because bucketing determines their file layout.

    Each task sorts about ``sort_bytes`` of Parquet data, regardless of the output file size. If a
    column type is unsupported by Arrow (e.g. year-month intervals), each task sorts a whole file.
    """
    if isinstance(table, BucketedTable) or not table.exists():
        return set()
    target_file_count = F.ceil(F.col("bytes") / file_bytes)
    partition_stats = (
        file_statistics(table).where(F.col("files") > 2 * target_file_count).collect()
    )
    fragmented = {tuple(partition) for *partition, _, _ in partition_stats}
    if fragmented:
        total_bytes = sum(row.bytes for row in partition_stats)
        num_ranges = math.ceil(total_bytes / file_bytes)
        splits_per_range = (
            math.ceil(total_bytes / num_ranges / sort_bytes)
            if _is_arrow_compatible(table.schema)
            else 1
        )
        sort_cols = quote_identifiers([*table.partition_by, *table.keys])
        df = table.read(fragmented).repartitionByRange(
            num_ranges * splits_per_range, *sort_cols
        )
        df = df.sortWithinPartitions(*sort_cols)
        if splits_per_range == 1:
            table.replace_partitions(df)
        else:
            with written_as_they_come(table.spark):
                table.replace_partitions(
                    _repartition_by_output_file(
                        df, table, fragmented, num_ranges, splits_per_range
                    )
                )
        log.info(
            "Compacted %d files of %s",
            sum(row.files for row in partition_stats),
            table.path,
        )
    return fragmented


def file_statistics(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each partition."""
    return (
        list_files(
            table.spark, table.path, [table.schema[name] for name in table.partition_by]
        )
        .groupBy(quote_identifiers(table.partition_by))
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def _is_arrow_compatible(schema: StructType) -> bool:
    try:
        round_trip_schema = from_arrow_schema(
            to_arrow_schema(schema), prefer_timestamp_ntz=True
        )
    except PySparkTypeError:
        return False
    return round_trip_schema.simpleString() == schema.simpleString()


def _repartition_by_output_file(
    df: DataFrame,
    table: Table,
    partitions: set[Partition],
    num_ranges: int,
    splits_per_range: int,
) -> DataFrame:
    """Concatenate each range's sorted splits, using one task per range and table partition.

    A shuffle does not preserve order, so rows are shuffled as numbered, compressed blocks. Sorting
    the blocks takes roughly the output file's size in memory, a tenth of what the rows would need.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch_index, batch in enumerate(batches):
            run_ends = pc.run_end_encode(batch["partition_hash"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                block = batch[start:end].select(["row"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write_batch(block)
                routing_cols = {
                    name: batch[name].take([start]) for name in ("partition", "piece")
                }
                payload_cols = {
                    "number": [batch_index],
                    "block": [sink.getvalue().to_pybytes()],
                }
                yield pa.record_batch(routing_cols | payload_cols)

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py())

    tagged_df = df.select(
        F.struct(*quote_identifiers(table.partition_by)).alias("partition"),
        F.spark_partition_id().alias("piece"),
        key_hash(table.partition_by).alias("partition_hash"),
        F.struct("*").alias("row"),
    )
    block_schema = tagged_df.schema[:2].add("number", "long").add("block", "binary")
    sorted_partitions = F.sort_array(table.partition_values(partitions))
    # Range and partition indexes never decrease in sort order, so their sum is unique per file.
    task_id = (
        F.expr(f"piece DIV {splits_per_range}")
        + F.array_position(sorted_partitions, F.col("partition"))
        - 1
    )
    return (
        tagged_df.mapInArrow(serialize_batches, block_schema)
        .repartitionById(num_ranges + len(partitions) - 1, task_id.cast("int"))
        .sortWithinPartitions("piece", "number")
        .mapInArrow(deserialize_batches, tagged_df.select("row").schema)
        .select("row.*")
    )
