"""A table stored as a plain Hive-partitioned Parquet directory with a declared schema.

There is no transaction log, so any Parquet reader can open a table. The initial load is a direct
write, which works well with object store committers. After that, rows are replaced only through
Spark's native overwrite, and only once the new data is fully written, so a failed job leaves the
existing data readable.

Concurrent writers are not supported. If the application is killed during table creation, or while
Spark is committing staged partitions, reads fail until the next write recovers the table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lakerefine.functions.columns import quote_identifiers, quote_identifier
from lakerefine.sources.files import Location, list_files, packed_by_size
from lakerefine.sources.literal import create_empty_df
from lakerefine.sources.scratch import ManagedDirectory, staged

log = logging.getLogger(__name__)

Partition = tuple
"""Partition values in partition column order. Each value may also be given as a string."""

AffectedPartitions = set[Partition] | None
"""A subset of a table's partitions, or ``None`` for the entire table."""

BUCKETS_MARKER = "_buckets"
_LAYOUTS_DIR = "_layouts"
_GLOB_CHARACTERS = "*?[]{}\\"


class RefusedBatch(ValueError):
    """Raised when a batch is rejected before any data is written."""

    reason = "refused"


class SchemaMismatch(RefusedBatch):
    reason = "schema_mismatch"


class UnfinishedWrite(RuntimeError):
    """Raised when reading a table left incomplete by an interrupted write."""


def read_stored_schema(table_dir: Location) -> StructType:
    """Read the latest evolved schema from storage, falling back to the data files' schema."""
    schema_markers = table_dir.matches(f"{_LAYOUTS_DIR}/*/_SUCCESS")
    return table_dir.spark.read.parquet(
        (schema_markers[-1].parent if schema_markers else table_dir).uri
    ).schema


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, which may be any URI the session's Hadoop config can access.

    Attributes:
        sole_writer: Cache the file listing between writes. Only safe if nothing else modifies the
            directory while this instance is in use.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sole_writer: bool = False
    _listing: dict[Partition, str] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if set(_GLOB_CHARACTERS) & set(self._folder.qualified_uri):
            raise ValueError(
                f"Spark would read {self.path} as a pattern; avoid {_GLOB_CHARACTERS}"
            )

    def exists(self) -> bool:
        return self._data_location() is not None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty if the table does not exist.

        The DataFrame captures the current file listing, so read again after every write.
        """
        self.require_whole()
        df = self._stored_rows()
        return df if partitions is None else df.filter(self.within(partitions))

    def require_whole(self) -> None:
        if self._unfinished_swaps() or self._creation_broke_off() and not self.exists():
            raise UnfinishedWrite(
                f"a write to {self.path} broke off; repeat that load first"
            )

    def versions(self) -> dict[Partition, str]:
        """Use Spark to hash each partition's file names, sizes and modification times."""
        if self.sole_writer and self._listing:
            return dict(self._listing)
        self._listing.clear()
        if location := self._data_location():
            string_fields = [
                StructField(name, StringType()) for name in self.partition_by
            ]
            grouped_files = list_files(self.spark, location.uri, string_fields).groupBy(
                quote_identifiers(self.partition_by)
            )
            file_hash = (
                "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
            )
            for *partition, version in grouped_files.agg(
                F.expr(f"hex(bit_xor({file_hash}))")
            ).collect():
                self._listing[tuple(partition)] = version or ""
        return dict(self._listing)

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a pruning predicate for the given partitions. It never evaluates to null."""
        # Struct comparison is null-safe, unlike scalar comparison.
        partition_struct = F.struct(*quote_identifiers(self.partition_by))
        return F.array_contains(self.partition_values(partitions), partition_struct)

    def partition_values(self, partitions: Collection[Partition]) -> Column:
        """Return the partitions as an array of structs matching the partition schema."""
        partition_schema = StructType(
            [StructField(n, self.schema[n].dataType) for n in self.partition_by]
        )
        literals = F.array(*(F.struct(*map(F.lit, values)) for values in partitions))
        return literals.cast(ArrayType(partition_schema))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself.

        Spark clears the target directory before overwriting it, so the new data is first staged in
        a hidden sibling directory. If the copy to the target fails, the staging directory is kept
        and :meth:`read` falls back to it until the next successful write.
        """
        self.prepare_for(df)
        self._require_no_foreign_files()
        if not self.exists():
            self._create(df)
            return
        staging_dir = ManagedDirectory(self._folder.parent, self._successor_prefix)
        try:
            self._write(df, staging_dir.location / "rows", "static")
        except Exception:
            staging_dir.remove()
            raise
        self._write(self._scan(staging_dir.location / "rows"), self._folder, "static")
        staging_dir.remove()

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving the others untouched.

        Spark stages the new files, so ``df`` may be derived from the table itself.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self.prepare_for(df)
        if self.exists():
            self._swap_in(df)
        else:
            self._create(df)

    def clear_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, which :meth:`replace_partitions` cannot do."""
        if not partitions:
            return
        view = f"table_{uuid.uuid4().hex}"
        partition_spec = ", ".join(
            f"{quote_identifier(name)} = ?" for name in self.partition_by
        )
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
        statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        # Spark can address the null partition of a string column, but not of a numeric column.
        string_fields = {
            name: StructField(name, StringType()) for name in self.partition_by
        }
        schema = StructType(
            [string_fields.get(field.name, field) for field in self.schema]
        )
        self.spark.read.schema(schema).parquet(self.path).createTempView(view)
        self._listing.clear()
        try:
            for values in partitions:
                self.spark.sql(statement, args=list(values))
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_where(self, df: DataFrame, **values: object) -> None:
        """Overwrite the rows matching the given column values, e.g. a specific year and month.

        Only partitions that contain or receive matching rows are rewritten, and their other rows
        are preserved. The batch is rejected if any row in ``df`` does not match.
        """
        self.prepare_for(df)
        condition = _build_equality_filter(values)
        with staged(df) as new_df:
            target_partitions, invalid_partitions = self._partitions_in_and_out(
                new_df, condition
            )
            if invalid_partitions:
                raise RefusedBatch(
                    f"{self.path}: some new rows lie outside of {values}"
                )
            partition_filter = _build_equality_filter(
                {n: v for n, v in values.items() if n in self.partition_by}
            )
            self._exchange(condition, partition_filter, new_df, target_partitions)

    def delete_where(
        self,
        condition: Column,
        instead: DataFrame,
        *,
        within: AffectedPartitions = None,
    ) -> None:
        """Delete the rows matching ``condition`` and insert ``instead`` in the same rewrite.

        Only partitions with deleted or inserted rows are rewritten.

        Args:
            within: Partitions containing the rows to delete, if known. No others are searched.
        """
        self.prepare_for(instead)
        with staged(instead) as new_df:
            target_partitions, _ = self._partitions_in_and_out(new_df, F.lit(True))
            # Partitions that receive inserts are always rewritten, so skip searching them.
            partition_filter = (
                F.lit(True)
                if within is None
                else self.within(within - target_partitions)
            )
            self._exchange(
                condition.eqNullSafe(True), partition_filter, new_df, target_partitions
            )

    def widened(self, schema: StructType) -> Self:
        """Return the table with an evolved schema. Added columns are null for existing rows.

        No data is rewritten. An empty Parquet file in ``_layouts`` records the schema for readers.
        """
        missing_columns = _get_column_signatures(
            self._stored_schema
        ) - _get_column_signatures(schema)
        if missing_columns:
            raise SchemaMismatch(
                f"{self.path}: the wider layout lacks {sorted(missing_columns)}"
            )
        location = self._data_location()
        if location is not None and len(schema) > len(self._stored_schema):
            schema_dir = location / f"{_LAYOUTS_DIR}/{len(schema):05}"
            create_empty_df(self.spark, schema).write.mode("append").parquet(
                schema_dir.uri
            )
            (schema_dir / "_SUCCESS").touch()
            # Invalidate the cache so this instance rejects writes that would drop the new columns.
            del vars(self)["_stored_schema"]
        return replace(self, schema=schema)

    def require_schema(self, df: DataFrame) -> None:
        """Raise unless ``df`` has the table's column names and types, in any order."""
        for expected_schema in (self.schema, self._stored_schema):
            expected = _get_column_signatures(expected_schema)
            actual = _get_column_signatures(df.schema)
            if expected != actual:
                raise SchemaMismatch(
                    f"{self.path}: the batch lacks {sorted(expected - actual)}"
                    f" and has unexpected {sorted(actual - expected)}"
                )

    def prepare_for(self, df: DataFrame) -> None:
        """Validate the schema of ``df``, then call :meth:`finish_swaps`."""
        self.require_schema(df)
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Recover any dynamic partition overwrite that was interrupted during its commit.

        Partitions that were not yet moved are fully written in Spark's staging directory, and one
        of them may already have been deleted from the table.
        """
        for staging_dir in self._unfinished_swaps():
            log.warning("Finishing the interrupted write in %s", staging_dir.uri)
            self._swap_in(self.spark.read.schema(self.schema).parquet(staging_dir.uri))
            (staging_dir / "_recovered").touch()

    def _unfinished_swaps(self) -> list[Location]:
        staging_dirs = (
            marker.parent
            for marker in self._folder.matches(".spark-staging-*/_SUCCESS")
        )
        return [
            directory
            for directory in staging_dirs
            if not (directory / "_recovered").exists()
        ]

    def _create(self, df: DataFrame) -> None:
        with self._being_created():
            self._write_first(df)

    @contextmanager
    def _being_created(self) -> Iterator[None]:
        """Add a sibling in-progress marker, as some committers expose files before the job ends."""
        marker = ManagedDirectory(self._folder.parent, self._creation_prefix)
        yield
        marker.remove()
        log.info("Created %s", self.path)

    def _write_first(self, df: DataFrame) -> None:
        self._write(df, self._folder, "static")

    def _creation_broke_off(self) -> bool:
        if (self._folder / "_SUCCESS").exists():
            return False
        return self._folder.parent.count_matches(f"{self._creation_prefix}-*") > 0

    def _stored_rows(self) -> DataFrame:
        location = self._data_location()
        return (
            create_empty_df(self.spark, self.schema)
            if location is None
            else self._scan(location)
        )

    def _exchange(
        self,
        delete_condition: Column,
        partition_filter: Column,
        new_df: DataFrame,
        target_partitions: set[Partition],
    ) -> None:
        """Replace rows matching ``delete_condition`` in the filtered and target partitions."""
        existing_df = self._stored_rows()
        if not self.exists():
            self._create(new_df)
        elif not self.partition_by:
            self.overwrite(existing_df.filter(~delete_condition).unionByName(new_df))
        else:
            with_deletes, with_retained_rows = self._partitions_in_and_out(
                existing_df.filter(partition_filter), delete_condition
            )
            if to_rewrite := target_partitions | with_deletes & with_retained_rows:
                fully_deleted = with_deletes - with_retained_rows
                self._rewrite(
                    existing_df.filter(
                        self.within(to_rewrite - fully_deleted) & ~delete_condition
                    ),
                    new_df,
                )
            self.clear_partitions(with_deletes - to_rewrite)

    def _rewrite(self, retained_df: DataFrame, new_df: DataFrame) -> None:
        self._swap_in(retained_df.unionByName(new_df))

    def _swap_in(self, df: DataFrame) -> None:
        if self._data_location() not in (None, self._folder):
            self.overwrite(self.read())
        with packed_by_size(self.spark):
            self._write(df, self._folder, "dynamic")

    @cached_property
    def _stored_schema(self) -> StructType:
        """The stored schema at first access, with declared partition types as paths are untyped."""
        location = self._data_location()
        if location is None:
            return self.schema
        inferred_schema = read_stored_schema(location)
        partition_fields = {name: self.schema[name] for name in self.partition_by}
        return StructType(
            [partition_fields.get(field.name, field) for field in inferred_schema]
        )

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _successor_prefix(self) -> str:
        return f"_{self._folder.name}.next"

    @cached_property
    def _creation_prefix(self) -> str:
        return f"_{self._folder.name}.creating"

    @property
    def _data_pattern(self) -> str:
        return f"{self.partition_by[0]}=*" if self.partition_by else "part-*.parquet"

    def _data_location(self) -> Location | None:
        """Locate the table directory, or the staged copy after a failed :meth:`overwrite`."""
        if not (self._folder / "_SUCCESS").exists():
            marker = self._folder.parent.newest_match(
                f"{self._successor_prefix}-*/rows/_SUCCESS"
            )
            if marker is not None:
                return marker.parent
        if (
            self._folder.count_matches(self._data_pattern)
            and not self._creation_broke_off()
        ):
            return self._folder
        self._require_no_foreign_files()
        return None

    def _require_no_foreign_files(self) -> None:
        """Raise if the directory has unrelated files, so a mistyped path cannot cause data loss."""
        if self._folder.count_matches("[!_.]*") > self._folder.count_matches(
            self._data_pattern
        ):
            layout = (
                f"partitioned by {self.partition_by}"
                if self.partition_by
                else "unpartitioned"
            )
            raise ValueError(
                f"{self.path} holds something other than a Parquet table, {layout}"
            )

    def _partitions_in_and_out(
        self, df: DataFrame, condition: Column
    ) -> tuple[set[Partition], set[Partition]]:
        """Return the partitions with matching rows and the partitions with non-matching rows."""
        partition_matches = (
            df.select(condition, *quote_identifiers(self.partition_by))
            .distinct()
            .collect()
        )
        return (
            {
                tuple(partition)
                for is_match, *partition in partition_matches
                if is_match
            },
            {
                tuple(partition)
                for is_match, *partition in partition_matches
                if not is_match
            },
        )

    def _scan(self, location: Location) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(location.uri)
        return self._in_declared_order(df)

    def _write(self, df: DataFrame, location: Location, overwrite_mode: str) -> None:
        if self.partition_by and self._folder.count_matches(f"{BUCKETS_MARKER}-*"):
            raise ValueError(
                f"{self.path} is bucketed, and must be written with its buckets"
            )
        self._listing.clear()
        (
            self._in_declared_order(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*self.partition_by)
            .parquet(location.uri)
        )

    def _in_declared_order(self, df: DataFrame) -> DataFrame:
        return (
            df
            if df.columns == self.schema.names
            else df.select(quote_identifiers(self.schema.names))
        )


def _build_equality_filter(values: Mapping[str, object]) -> Column:
    conditions = (
        F.equal_null(quote_identifier(name), F.lit(value))
        for name, value in values.items()
    )
    return reduce(and_, conditions, F.lit(True))


def _get_column_signatures(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}
