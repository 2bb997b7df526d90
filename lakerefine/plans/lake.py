"""The stored tables of a plan, and the steps that load and validate them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakerefine.concurrency import run_concurrently
from lakerefine.functions.calendar import Period
from lakerefine.functions.columns import quote_identifiers, all_not_null
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.joins import bloom_prefilter, can_broadcast, join_on
from lakerefine.operators.marts import stack_marts, summarize
from lakerefine.plans.incremental import enforce_on_table, summarize_table
from lakerefine.plans.plan import Plan
from lakerefine.sources.bookmark import Bookmark, PartitionVersions, versions
from lakerefine.sources.bucketed_table import BucketedTable, read_bucket_count
from lakerefine.sources.compaction import TARGET_FILE_BYTES, compact
from lakerefine.sources.files import Location, packed_by_size
from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.literal import create_empty_df
from lakerefine.sources.scratch import staged
from lakerefine.sources.serving import ServingDatabase
from lakerefine.sources.table import Table, AffectedPartitions, read_stored_schema

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class BronzeChange:
    """The only bronze batch not yet applied to silver, valid while both match ``versions``."""

    valid_rows: DataFrame
    versions: PartitionVersions


@dataclass(frozen=True)
class Lake:
    """The ``bronze``, ``silver``, ``gold/<mart>`` and ``quarantine`` tables under one root URI.

    Every step is idempotent, except that rows with a null key column are inserted again on each
    run unless ``null_safe`` is set. Steps downstream of a stored layer read only its changed
    partitions. Their incremental state, in ``_bookmarks`` and ``_subtotals``, can safely be
    deleted between runs.

    Attributes:
        serving: Optional database that :meth:`load_gold` publishes the marts to.
        parallel_writes: Maximum number of lake marts and serving tables written concurrently.
        sole_writer: Assume that nothing else modifies the layers while this object is in use.
    """

    spark: SparkSession
    plan: Plan
    root: str
    raw_schema: StructType
    serving: ServingDatabase | None = None
    null_safe: bool = False
    parallel_writes: int = 6
    sole_writer: bool = False

    @classmethod
    def open(cls, spark: SparkSession, plan: Plan, root: str, **options) -> Lake:
        """Open an existing lake, deriving the raw schema from its bronze table."""
        bronze_schema = read_stored_schema(Location(spark, root) / "bronze")
        raw_schema = StructType(
            [
                field
                for field in bronze_schema
                if field.name not in plan.calendar_columns
            ]
        )
        return cls(spark, plan, root, raw_schema, **options)

    def widened(self, raw_schema: StructType) -> Lake:
        """Return the lake with an evolved schema. Added columns are null in existing rows.

        No stored files are rewritten. A schema that drops a column or changes its type is rejected.
        """
        evolved_lake = replace(self, raw_schema=raw_schema)
        self.quarantine.widened(evolved_lake.quarantine.schema)
        for table in (self.silver, self.bronze):
            table.widened(evolved_lake._no_rows.schema)
        return evolved_lake

    def sized_for(self, raw_df: DataFrame) -> Lake:
        """Return the lake with its bucket count derived from ``raw_df``, if no layer exists yet."""
        is_loaded = self.bronze.exists() or self.silver.exists()
        if is_loaded or not isinstance(self.bronze, BucketedTable):
            return self
        return replace(
            self, plan=replace(self.plan, buckets=self.bronze.bucket_count(raw_df))
        )

    def location(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    @cached_property
    def bronze(self) -> KeyedTable:
        return self._layer("bronze")

    @cached_property
    def silver(self) -> KeyedTable:
        return self._layer("silver")

    @cached_property
    def marts(self) -> dict[str, KeyedTable]:
        return {
            mart.name: KeyedTable(
                self.spark,
                self.location(f"gold/{mart.name}").uri,
                mart.totals(self._no_rows).schema,
                keys=(mart.key,),
                null_safe=self.null_safe,
            )
            for mart in self.plan.marts
        }

    @cached_property
    def quarantine(self) -> Table:
        schema = StructType([*self.raw_schema, StructField("batch_id", StringType())])
        return Table(self.spark, self.location("quarantine").uri, schema, ("batch_id",))

    def set_aside(self, raw_df: DataFrame, batch_id: str) -> None:
        """Quarantine raw rows. A retry with the same ``batch_id`` overwrites the earlier attempt."""
        self.quarantine.replace_partitions(
            raw_df.withColumn("batch_id", F.lit(batch_id))
        )

    def load_bronze(self, raw_df: DataFrame) -> BronzeChange | None:
        """Upsert the highest-ranked raw row per key into bronze.

        If silver was up to date before this load, return the change to pass to :meth:`load_silver`.
        """
        df = self.plan.dated(raw_df)
        self.bronze.prepare_for(df)
        silver_was_current = self._silver_is_current()
        self.bronze.upsert_deduped(df, self.plan.prefer)
        if not silver_was_current:
            return None
        return BronzeChange(self.plan.cleaning.accepted(df), self._silver_versions())

    def load_silver(self, change: BronzeChange | None = None) -> AffectedPartitions:
        """Update silver incrementally, as if all valid bronze rows were upserted into it.

        Given the latest ``change``, only the matching bronze rows are merged, or their entire
        partitions if the tables are bucketed and the keys are too large to broadcast. Otherwise,
        partitions that changed in either layer are merged, or all partitions if the rules changed.
        The result is the same for every strategy and data size: keys are matched null-safely here,
        so a bronze row with a null key column reaches silver only once.

        Nothing is deleted: a record that was updated to invalid values keeps its last valid
        version. Use :meth:`apply_to_silver` with ``delete_invalid`` to delete it instead.
        """
        self.silver.finish_swaps()
        bookmark = self._bookmark("silver")
        current_versions = self._silver_versions()
        if change is not None and change.versions == current_versions:
            footprint = self.silver.footprint(change.valid_rows)
            both_bucketed = all(
                isinstance(t, BucketedTable) for t in (self.bronze, self.silver)
            )
            if (
                both_bucketed
                and footprint.partitions
                and not can_broadcast(self.spark, footprint.key_bytes)
            ):
                # Merge entire partitions bucket by bucket; looking up this many keys needs a shuffle.
                bronze_df = self.bronze.read(footprint.partitions)
                footprint = None
            else:
                bronze_df = self.bronze.matching_nulls().lookup(
                    change.valid_rows, footprint
                )
        else:
            bronze_df = self.bronze.read(bookmark.pending(current_versions))
            footprint = None
        period = self.plan.cleaning.period
        in_period = F.col("year").isin(*period.years) & F.col("month").isin(
            *period.months
        )
        valid_df = self.plan.cleaning.accepted(bronze_df.filter(in_period))
        affected_partitions = set()
        if footprint is None or footprint.partitions:
            self.silver.require_schema(valid_df)
            affected_partitions = self.silver.matching_nulls().upsert(
                valid_df, check_keys=False, within=footprint
            )
        bookmark.save(self._silver_versions())
        return affected_partitions

    def load_bronze_and_silver(self, batch_df: DataFrame) -> None:
        """Concurrently upsert a batch into bronze and its valid rows into silver.

        The batch must already be deduplicated and include the calendar columns.
        """
        loads = [
            (self.bronze, batch_df),
            (self.silver, self.plan.cleaning.accepted(batch_df)),
        ]
        for table, _ in loads:
            table.require_schema(batch_df)
        with packed_by_size(self.spark):
            run_concurrently(
                self.spark,
                lambda load: load[0].upsert(load[1], check_keys=False),
                loads,
            )

    def load_history(self, raw_df: DataFrame, delivery_column: str) -> None:
        """Backfill many deliveries at once, as if they were loaded sequentially, oldest first.

        Both layers get the latest version of each key. The history is rescanned only for keys whose
        latest version is invalid, to find the last valid version that silver would have kept.
        """
        plan, lake = self.plan, self.sized_for(raw_df)
        has_matchable_key = F.lit(True) if self.null_safe else all_not_null(plan.keys)
        latest_df = dedupe(
            raw_df.filter(has_matchable_key), plan.keys, [delivery_column, *plan.prefer]
        )
        null_key_df = dedupe(
            raw_df.filter(~has_matchable_key),
            [*plan.keys, delivery_column],
            plan.prefer,
        )
        with (
            lake._merged_into_bronze(
                plan.dated(latest_df), plan.dated(null_key_df)
            ) as batch_df,
            lake.bronze.staged(
                batch_df.filter(has_matchable_key & ~plan.cleaning.is_valid(batch_df))
            ) as invalid_df,
            staged(
                self.latest_versions(raw_df, delivery_column, invalid_df, valid=True)
            ) as last_valid_df,
        ):
            lake.silver.upsert_parts(plan.cleaning.accepted(batch_df), last_valid_df)

    def latest_versions(
        self,
        history_df: DataFrame,
        delivery_column: str,
        lookup_df: DataFrame,
        *,
        valid: bool,
    ) -> DataFrame:
        """Return the latest row for each key in ``lookup_df``, after deduplicating each delivery.

        If ``valid`` is set, return the latest valid row instead. ``lookup_df`` is read three times,
        so stage it if it is expensive to compute.
        """
        versions_df = self.delivered_versions(history_df, delivery_column, lookup_df)
        return self.latest_of(versions_df, delivery_column, lookup_df, valid=valid)

    def delivered_versions(
        self, history_df: DataFrame, delivery_column: str, lookup_df: DataFrame
    ) -> DataFrame:
        """Return one row per delivery and key in ``lookup_df``, plus Bloom filter false positives."""
        plan = self.plan
        candidates_df = bloom_prefilter(
            history_df, lookup_df.select(quote_identifiers(plan.keys))
        )
        return plan.dated(
            dedupe(candidates_df, [*plan.keys, delivery_column], plan.prefer)
        )

    def latest_of(
        self,
        versions_df: DataFrame,
        delivery_column: str,
        lookup_df: DataFrame,
        *,
        valid: bool,
    ) -> DataFrame:
        """Return the latest row from :meth:`delivered_versions` for each key in ``lookup_df``.

        If ``valid`` is set, return the latest valid row instead.
        """
        plan = self.plan
        keys_df = lookup_df.select(quote_identifiers(self.plan.keys))
        candidates_df = plan.cleaning.accepted(versions_df) if valid else versions_df
        latest_df = dedupe(candidates_df, plan.keys, [delivery_column])
        return join_on(
            latest_df, keys_df, plan.keys, "left_semi", null_safe=self.null_safe
        )

    def apply_to_silver(
        self, raw_df: DataFrame, *, delete_invalid: bool = False
    ) -> AffectedPartitions:
        """Deduplicate a raw batch and upsert its valid rows into silver, without reading bronze."""
        self.silver.prepare_for(self.plan.dated(raw_df))
        if not self.silver.exists():
            return self.silver.upsert(self.plan.silver_rows(raw_df), check_keys=False)
        with staged(self.plan.bronze_rows(raw_df)) as batch_df:
            if delete_invalid:
                return self.silver.upsert_or_delete(
                    batch_df, self.plan.cleaning.is_valid(batch_df)
                )
            return self.silver.upsert(
                self.plan.cleaning.accepted(batch_df), check_keys=False
            )

    def rebuild_silver_month(
        self, raw_df: DataFrame, year: int, month: int, version_column: str
    ) -> None:
        """Overwrite one month of silver with the valid rows from the full raw history.

        Each key uses its row with the highest ``version_column``. Other months are not rewritten.
        """
        plan = self.plan
        history_df = raw_df.filter(
            Period((year,), (month,)).contains(plan.cleaning.time_column)
        )
        latest_df = plan.dated(
            dedupe(history_df, plan.keys, (version_column, *plan.prefer))
        )
        self.silver.replace_where(
            plan.cleaning.accepted(latest_df), year=year, month=month
        )

    def load_gold(self, df: DataFrame | None = None) -> None:
        """Aggregate silver, or ``df`` if given, in one scan, then store and publish each mart.

        Marts in the lake are upserted by key, so unmatched keys are retained. Serving tables are
        overwritten with only the new rows.
        """
        marts = self.plan.marts
        self._publish(
            self._summary_of(self.silver) if df is None else summarize(df, marts)
        )

    def sync_gold(self, source: KeyedTable) -> None:
        """Overwrite the marts with aggregates of the valid rows in the bronze or silver table.

        Unlike :meth:`load_gold`, this removes groups that no longer have any rows.
        """
        self._publish(self._summary_of(source), replace=True)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files in bronze and silver without changing any rows."""
        silver_was_current = self._silver_is_current()
        for table in (self.bronze, self.silver):
            compact(table, file_bytes)
        if silver_was_current:
            self._bookmark("silver").save(self._silver_versions())

    def tables_of(self, layer: str) -> dict[str, KeyedTable]:
        """Return a layer's tables, keyed by the names used in the plan's contracts."""
        if layer == "gold":
            return self.marts
        return {layer: {"bronze": self.bronze, "silver": self.silver}[layer]}

    def gate(self, layer: str) -> None:
        """Raise a ``QualityError`` if any stored table in the layer violates its contract."""
        for name, table in self.tables_of(layer).items():
            if name in self.plan.contracts:
                enforce_on_table(
                    self.plan.contracts[name], table, self._bookmark(f"{name}_gate")
                )

    def stored_marts(self) -> DataFrame:
        """Read all marts from the lake as ``mart``, ``group_key`` and ``measure`` columns."""
        return stack_marts({name: table.read() for name, table in self.marts.items()})

    def served_marts(self) -> DataFrame:
        """Read all marts from the serving database, with the schema of :meth:`stored_marts`."""
        return stack_marts(
            {name: self.serving.read(self.spark, name) for name in self.marts}
        )

    @contextmanager
    def _merged_into_bronze(
        self, df: DataFrame, *other_dfs: DataFrame
    ) -> Iterator[DataFrame]:
        """Upsert the parts of a deduplicated batch into bronze and yield the materialized batch."""
        self.bronze.prepare_for(df)
        if self.bronze.exists():
            with self.bronze.staged(df, *other_dfs) as batch_df:
                self.bronze.upsert(batch_df, check_keys=False)
                yield batch_df
        else:
            # A new table contains only this batch, so no staged copy is needed.
            self.bronze.upsert_parts(df, *other_dfs)
            yield self.bronze.read()

    def _summary_of(self, source: KeyedTable) -> DataFrame:
        cleaning = None if source is self.silver else self.plan.cleaning
        return summarize_table(
            source, self.plan.marts, self.location("_subtotals"), cleaning
        )

    def _publish(self, summary_df: DataFrame, *, replace: bool = False) -> None:
        with staged(summary_df) as totals_df:
            writes = []
            for mart in self.plan.marts:
                mart_df, table = mart.pick(totals_df), self.marts[mart.name]
                write_fn = (
                    table.overwrite
                    if replace
                    else partial(table.upsert, check_keys=False)
                )
                writes.append(partial(write_fn, mart_df))
                if self.serving is not None:
                    writes.append(partial(self.serving.reload, mart_df, mart.name))
            run_concurrently(self.spark, call, writes, self.parallel_writes)

    def _bookmark(self, step: str) -> Bookmark:
        return Bookmark(self.location(f"_bookmarks/{step}"))

    def _silver_versions(self) -> PartitionVersions:
        return versions(self.plan.cleaning, self.bronze, self.silver)

    def _silver_is_current(self) -> bool:
        bookmark = self._bookmark("silver")
        return (
            self.silver.exists() and bookmark.pending(self._silver_versions()) == set()
        )

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.plan.dated(create_empty_df(self.spark, self.raw_schema))

    def _layer(self, name: str) -> KeyedTable:
        """Return a layer's table, bucketed unless the plan disables it or it exists unbucketed."""
        location, plan = self.location(name), self.plan
        table_args = (
            self.spark,
            location.uri,
            self._no_rows.schema,
            plan.partition_by,
            self.sole_writer,
        )
        options = {
            "keys": plan.keys,
            "null_safe": self.null_safe,
            "keys_fix_partition": plan.keys_fix_partition,
        }
        unbucketed_table = KeyedTable(
            *table_args, **options, many_partitions="day" in plan.partition_by
        )
        if plan.buckets == 0 or not plan.partition_by:
            return unbucketed_table
        if (
            plan.buckets is None
            and not read_bucket_count(location)
            and unbucketed_table.exists()
        ):
            return unbucketed_table
        return BucketedTable(
            *table_args, **options, buckets=plan.buckets, like=self.location("bronze")
        )
