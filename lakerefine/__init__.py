"""Refine raw data files into clean, validated, analytics-ready tables on stock Apache Spark."""

from lakerefine.functions.calendar import Period
from lakerefine.operators.cleaning import Cleaning
from lakerefine.operators.dedupe import dedupe
from lakerefine.operators.marts import Mart
from lakerefine.plans.lake import Lake
from lakerefine.plans.plan import Plan
from lakerefine.quality.contract import Contract, QualityError
from lakerefine.sources.bucketed_table import BucketedTable
from lakerefine.sources.keyed_table import KeyedTable
from lakerefine.sources.serving import PublishError, ServingDatabase
from lakerefine.sources.table import RefusedBatch, Table, UnfinishedWrite

__all__ = [
    "BucketedTable",
    "Cleaning",
    "Contract",
    "KeyedTable",
    "Lake",
    "Mart",
    "Period",
    "Plan",
    "PublishError",
    "QualityError",
    "RefusedBatch",
    "ServingDatabase",
    "Table",
    "UnfinishedWrite",
    "dedupe",
]
