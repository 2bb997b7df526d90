"""Declarative definition of a dataset's bronze, silver and gold layers, independent of storage."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import DataFrame

from lakerefine.functions.calendar import ALL_MONTHS, Period, with_date_parts
from lakerefine.operators.cleaning import Cleaning
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.marts import Mart
from lakerefine.quality.contract import Contract

_SECTIONS = {"bronze", "silver", "gold", "contracts"}
_BRONZE_SETTINGS = {"keys", "prefer", "time_column", "partition_by", "buckets"}
_SILVER_SETTINGS = {"years", "months", "required", "rules"}


@dataclass(frozen=True)
class Plan:
    """The key, cleaning rules, marts and contracts of a dataset.

    Attributes:
        keys: The columns that identify a record.
        prefer: Ordering columns for deduplication. The highest row per key in a batch is kept.
        cleaning: Validation rules for silver. ``year`` and ``month`` derive from its time column.
        partition_by: Partition columns of bronze and silver. An upsert rewrites entire partitions,
            so very large tables should use ``year``, ``month`` and ``day``.
        buckets: Number of files per partition, bucketed by key so that merges never shuffle stored
            rows. By default it is derived from the size of the first load; 0 disables bucketing.
        contracts: Quality contracts, keyed by ``bronze``, ``silver`` or a mart name.
    """

    keys: tuple[str, ...]
    prefer: tuple[str, ...]
    cleaning: Cleaning
    marts: tuple[Mart, ...]
    partition_by: tuple[str, ...] = ("month",)
    buckets: int | None = None
    contracts: Mapping[str, Contract] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_tables = set(self.contracts) - {
            "bronze",
            "silver",
            *(mart.name for mart in self.marts),
        }
        if unknown_tables:
            raise ValueError(
                f"contracts for tables that the plan lacks: {sorted(unknown_tables)}"
            )

    @classmethod
    def load(cls, path: str | Path) -> Plan:
        """Load a plan from a TOML file. Contract paths are resolved relative to that file."""
        path = Path(path)
        config = tomllib.loads(path.read_text(encoding="utf-8"))
        bronze = config["bronze"]
        silver = config["silver"]
        unknown_settings = set(config) - _SECTIONS
        unknown_settings |= (set(bronze) - _BRONZE_SETTINGS) | (
            set(silver) - _SILVER_SETTINGS
        )
        if unknown_settings:
            raise ValueError(f"{path} has unknown settings: {sorted(unknown_settings)}")
        return cls(
            keys=tuple(bronze["keys"]),
            prefer=tuple(bronze.get("prefer", ())),
            partition_by=tuple(bronze.get("partition_by", cls.partition_by)),
            buckets=bronze.get("buckets"),
            cleaning=Cleaning(
                time_column=bronze["time_column"],
                period=Period(
                    tuple(silver["years"]), tuple(silver.get("months", ALL_MONTHS))
                ),
                required=tuple(silver.get("required", ())),
                rules=silver.get("rules", {}),
            ),
            marts=tuple(
                Mart(name, **mart_config)
                for name, mart_config in config["gold"].items()
            ),
            contracts={
                table: Contract.load(path.parent / contract_path)
                for table, contract_path in config.get("contracts", {}).items()
            },
        )

    @property
    def calendar_columns(self) -> tuple[str, ...]:
        """The date part columns that bronze adds to the raw schema."""
        return (
            ("year", "month", "day")
            if "day" in self.partition_by
            else ("year", "month")
        )

    @property
    def keys_fix_partition(self) -> bool:
        """Whether the key determines the partition, so records cannot move between partitions."""
        derived_columns = (
            self.calendar_columns if self.cleaning.time_column in self.keys else ()
        )
        return set(self.partition_by) <= {*self.keys, *derived_columns}

    def mart(self, name: str) -> Mart:
        return {mart.name: mart for mart in self.marts}[name]

    def with_period(self, period: Period) -> Plan:
        return replace(self, cleaning=replace(self.cleaning, period=period))

    def with_marts(self, *names: str) -> Plan:
        """Return a copy of the plan with only the named marts."""
        selected_tables = {"bronze", "silver", *names}
        contracts = {
            table: c for table, c in self.contracts.items() if table in selected_tables
        }
        return replace(self, marts=tuple(map(self.mart, names)), contracts=contracts)

    def dated(self, raw_df: DataFrame) -> DataFrame:
        """Add the calendar columns to raw rows to match the bronze and silver schema."""
        return with_date_parts(raw_df, self.cleaning.time_column, self.calendar_columns)

    def bronze_rows(self, raw_df: DataFrame) -> DataFrame:
        return self.dated(dedupe(raw_df, self.keys, self.prefer))

    def silver_rows(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate, then validate. A key is dropped if its highest-ranked row is invalid."""
        return self.cleaning.accepted(self.bronze_rows(raw_df))
