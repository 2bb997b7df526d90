"""Helpers for reading, writing and running Parquet file streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakerefine.functions.columns import quote_identifier
from lakerefine.sources.files import Location
from lakerefine.sources.scratch import create_scratch_dir


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, at most ``max_files`` per micro-batch."""
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def append_stream(
    stream_df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append every row to a Parquet directory exactly once, across failures and restarts."""
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def start(writer: DataStreamWriter, state_stores: int | None = None) -> StreamingQuery:
    """Start a streaming query, limiting a new query to at most ``state_stores`` state stores.

    Spark opens one state store per shuffle partition and commits each in every micro-batch. A large
    deduplication may need thousands, but that overhead would dominate a low-cardinality aggregation.
    A query copies the session config on startup, so the setting is only overridden while it starts.
    """
    if state_stores is None:
        return writer.start()
    conf = writer._spark.conf
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(conf.get(conf_key))
    conf.set(conf_key, min(original_partitions, state_stores))
    try:
        return writer.start()
    finally:
        conf.set(conf_key, original_partitions)


def run_available_now(
    *writers: DataStreamWriter, state_stores: int | None = None
) -> None:
    """Run streaming queries concurrently until all currently available input is processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(writer.trigger(availableNow=True), state_stores))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_history(
    history_df: DataFrame,
    date_column: str,
    job: Callable[[DataFrame], DataStreamWriter],
    state_stores: int | None = None,
) -> None:
    """Replay historical data through a streaming job as files, one date at a time.

    The data is partitioned by date in a single pass. Each partition is moved into the stream's
    input directory once the previous one has been processed.
    """
    spark = history_df.sparkSession
    staging_dir, input_dir = (
        Location(spark, create_scratch_dir(spark, name))
        for name in ("waiting", "inbox")
    )
    replay_df = history_df.withColumn(
        "replay_date", F.col(quote_identifier(date_column))
    )
    replay_df.write.parquet(staging_dir.uri, "append", partitionBy="replay_date")
    query = start(
        job(read_file_stream(spark, (input_dir / "*").uri, history_df.schema)),
        state_stores,
    )
    try:
        for index, partition_dir in enumerate(staging_dir.matches("replay_date=*")):
            partition_dir.move_to(input_dir / str(index))
            query.processAllAvailable()
    finally:
        query.stop()
