"""Jobs for the ``lineitem`` and ``orders`` tables in a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakerefine.plans.plan import Plan
from lakerefine.plans.runs import run_batch
from lakerefine.quality.contract import Contract
from lakerefine.sources.raw import read_raw
from lakerefine.sources.scratch import create_scratch_dir

CONFIG = Path(__file__).parent / "config"


def lineitem_layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items through the bronze, silver and gold layers and return the stored marts."""
    plan = Plan.load(CONFIG / "order_lines_plan.toml")
    lake = run_batch(
        spark, plan, f"{data_dir}/lineitem.parquet", create_scratch_dir(spark, "lake")
    )
    return lake.stored_marts()


def orders_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders against the data quality contract and return the report."""
    contract = Contract.load(CONFIG / "orders_checks.toml")
    return contract.evaluate(read_raw(spark, f"{data_dir}/orders.parquet"))
