"""A keyed table that merges batches of any size without shuffling existing rows.

Each partition is hash-bucketed by key into a fixed number of files. A merge shuffles only the
batch and uses a bucketed join. Merges between identically bucketed tables and duplicate key checks
need no shuffle at all.

Spark reads bucketing metadata only from its catalog, so the directory is registered as an external
table on first use. Other readers still see a plain Parquet directory.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers, estimate_row_bytes
from lakerefine.sources.files import TASK_BYTES, Location, digest, small_splits
from lakerefine.sources.keyed_table import BatchStats, KeyedTable
from lakerefine.sources.scratch import ManagedDirectory, get_scratch_root
from lakerefine.sources.table import BUCKETS_MARKER, AffectedPartitions

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MEMORY_PER_FILE_BYTE = 8
_shuffle_partitions_lock = threading.Lock()


def estimate_bucket_count(df: DataFrame, bucket_bytes: int = TASK_BYTES) -> int:
    """Estimate a bucket count from the size of the input files, with at least one bucket per core.

    Inputs without file statistics, such as streaming micro-batches, are sized in an extra pass.
    """
    spark = df.sparkSession
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(i) for i in range(java_leaves.size()))
    file_relations = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    input_bytes = sum(int(str(leaf.stats().sizeInBytes())) for leaf in file_relations)
    if not 0 < input_bytes < 2**62:
        input_bytes = (
            df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
        ) / _MEMORY_PER_FILE_BYTE
    num_buckets = max(
        math.ceil(input_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def read_bucket_count(table_dir: Location) -> int | None:
    """Return the bucket count the table was created with, or ``None`` if none is recorded."""
    markers = table_dir.matches(f"{BUCKETS_MARKER}-*-*")
    return int(markers[0].name.split("-")[1]) if markers else None


@contextmanager
def shuffled_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count, unless a concurrent write is overriding it.

    The override only avoids a shuffle and never affects results, so other writes need not block.
    """
    if not _shuffle_partitions_lock.acquire(blocking=False):
        yield
        return
    with ExitStack() as cleanup:
        cleanup.callback(_shuffle_partitions_lock.release)
        if (previous_value := spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)) is None:
            cleanup.callback(spark.conf.unset, SHUFFLE_PARTITIONS_SETTING)
        else:
            cleanup.callback(spark.conf.set, SHUFFLE_PARTITIONS_SETTING, previous_value)
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, partitions)
        yield


@dataclass(frozen=True, kw_only=True)
class BucketedTable(KeyedTable):
    """A partitioned :class:`KeyedTable` whose bucket count is fixed at creation.

    A merge runs one task per bucket and sets the shuffle partition count to match, so a single
    shuffle both deduplicates and buckets the batch. With ``null_safe``, the only existing rows
    that are shuffled are those with a null in their key.

    Attributes:
        buckets: Defaults to the recorded count, or :func:`estimate_bucket_count` for a new table.
        like: Location of another table whose bucket count, if any, a new table inherits.
    """

    buckets: int | None = None
    like: Location | None = None
    _registered: set[str] = field(default_factory=set, init=False, compare=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.partition_by or (self.buckets is not None and self.buckets < 1):
            raise ValueError(
                f"{self.path} needs partition columns and at least one bucket"
            )

    def overwrite(self, df: DataFrame) -> None:
        self.replace_where(df)

    def upsert_deduped(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        within: BatchStats | None = None,
    ) -> AffectedPartitions:
        self.prepare_for(df)
        if self.buckets or self.exists():
            return super().upsert_deduped(df, order_by, within=within)
        # Estimate the bucket count before deduplicating to avoid an extra shuffle.
        return replace(self, buckets=self.bucket_count(df)).upsert_deduped(df, order_by)

    def bucket_count(self, df: DataFrame) -> int:
        """Return the table's bucket count, or the count it would get if created from ``df``."""
        if self.exists():
            return self._count
        return (
            self.buckets
            or (self.like and read_bucket_count(self.like))
            or estimate_bucket_count(df)
        )

    def upsert_parts(
        self, batch_df: DataFrame, *other_dfs: DataFrame
    ) -> AffectedPartitions:
        for part_df in (batch_df, *other_dfs):
            self.prepare_for(part_df)
        if self.exists():
            return super().upsert_parts(batch_df, *other_dfs)
        with self._being_created():
            self._write_first(batch_df, *other_dfs)
        return None

    @contextmanager
    def staged(self, batch_df: DataFrame, *other_dfs: DataFrame) -> Iterator[DataFrame]:
        """Stage the batch with this table's bucketing so merges do not have to reshuffle it."""
        self.require_schema(batch_df)
        num_buckets = self.bucket_count(batch_df)
        staging_dir = ManagedDirectory(get_scratch_root(self.spark), "staged")
        staging_table = replace(
            self, path=(staging_dir.location / "rows").uri, buckets=num_buckets
        )
        try:
            staging_table.upsert_parts(batch_df, *other_dfs)
            yield staging_table.read()
        finally:
            for table_name in staging_table._registered:
                self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            staging_dir.remove()

    def _write_first(self, df: DataFrame, *other_dfs: DataFrame) -> None:
        num_buckets = self.bucket_count(df)
        table_name = self._register(num_buckets, "static")
        # Repartition each part separately so parts that are already bucketed skip the shuffle.
        bucketed_dfs = (
            part_df.repartition(num_buckets, *quote_identifiers(self.keys))
            for part_df in (df, *other_dfs)
        )
        with shuffled_into(df.sparkSession, num_buckets):
            self._insert(
                reduce(lambda left, right: left.unionByName(right), bucketed_dfs),
                table_name,
            )
        self._marker(num_buckets).touch()

    def _swap_in(self, df: DataFrame) -> None:
        self._insert(self._arranged(df), self._name)

    def _rewrite(self, retained_df: DataFrame, new_df: DataFrame) -> None:
        with shuffled_into(retained_df.sparkSession, self._count):
            self._insert(
                self._arranged(retained_df).unionByName(self._arranged(new_df)),
                self._name,
            )

    def _insert(self, df: DataFrame, table_name: str) -> None:
        self._listing.clear()
        data_cols = [
            column for column in self.schema.names if column not in self.partition_by
        ]
        writer = df.select(quote_identifiers([*data_cols, *self.partition_by])).write
        with small_splits(df.sparkSession):
            writer.insertInto(table_name, overwrite=True)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Spark skips this shuffle if the input already has the required partitioning.
        return df.repartition(self._count, *quote_identifiers(self.keys))

    def _beside_stored_rows(self, keys_df: DataFrame) -> DataFrame:
        # If the keys had more partitions than there are buckets, Spark would shuffle the table.
        return self._arranged(keys_df)

    def _broadcasts(self, key_bytes: int) -> bool:
        # Without a bucketed join, Spark would not keep each bucket in a single task and file.
        return False

    @property
    def _tasks(self) -> int:
        return min(self._count, super()._tasks)

    def _scan(self, location: Location) -> DataFrame:
        table_name = self._name
        self.spark.catalog.recoverPartitions(table_name)
        return self._in_declared_order(self.spark.table(table_name))

    @property
    def _count(self) -> int:
        """The validated bucket count. Mismatched bucketing would make merges silently miss keys."""
        num_buckets = self.buckets or read_bucket_count(self._folder)
        if not (num_buckets and self._marker(num_buckets).exists()):
            raise ValueError(
                f"{self.path} was not created with these buckets of this key"
            )
        return num_buckets

    @property
    def _name(self) -> str:
        return self._register(self._count, "dynamic")

    def _marker(self, num_buckets: int) -> Location:
        layout_hash = digest(repr((self.partition_by, self.keys)))
        return self._folder / f"{BUCKETS_MARKER}-{num_buckets}-{layout_hash}"

    def _register(self, num_buckets: int, overwrite_mode: str) -> str:
        """Register the table and return its catalog name, unique per location, layout and mode."""
        table_ddl = (
            f"({self.schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS (partitionOverwriteMode '{overwrite_mode}',"
            " mapreduce.fileoutputcommitter.marksuccessfuljobs 'true')"
            f" PARTITIONED BY ({', '.join(quote_identifiers(self.partition_by))})"
            f" CLUSTERED BY ({', '.join(quote_identifiers(self.keys))}) INTO {num_buckets} BUCKETS"
        )
        uri = self._folder.qualified_uri
        table_name = f"lakerefine_{digest(uri, table_ddl)}"
        if table_name not in self._registered:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION ?",
                args=[uri],
            )
            self._registered.add(table_name)
        return table_name
