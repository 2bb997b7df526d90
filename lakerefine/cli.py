"""Load, validate and query a medallion data lake from the command line.

The exit code is 0 on success, 2 for invalid arguments, 3 if a quality gate failed and 4 if a batch
was rejected. Any other failure exits with 1, the only code that a scheduler should retry.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from lakerefine.catalog import QUERIES
from lakerefine.plans.lake import LAYERS, Lake
from lakerefine.plans.plan import Plan
from lakerefine.plans.repairs import release, withdraw
from lakerefine.plans.runs import run_batch, run_gated, run_new_files
from lakerefine.quality.contract import Contract, QualityError
from lakerefine.sources.raw import read_raw
from lakerefine.sources.serving import ServingDatabase
from lakerefine.sources.table import RefusedBatch
from lakerefine.trips.data import DELIVERY_DATE, PLAN_FILE, SUPPLIED_KEY_COLUMNS

log = logging.getLogger(__name__)

GATE_FAILED, BATCH_REFUSED = 3, 4

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakerefine").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false", **dict(options.conf)}
    spark = SparkSession.builder.config(map=spark_conf).getOrCreate()
    try:
        options.command(spark, options)
    except QualityError as error:
        log.error("%s", error)
        return GATE_FAILED
    except RefusedBatch as error:
        log.error("%s", error)
        return BATCH_REFUSED
    return 0


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load bronze, silver and gold, with a quality gate after each."""
    run = (
        run_new_files
        if options.new_files_only
        else partial(run_gated, run_id=options.run_id)
    )
    run(
        spark,
        Plan.load(options.plan),
        options.raw,
        options.lake,
        quarantine_null_keys=options.quarantine_null_keys,
        **_lake_options(spark, options),
    )


def _load_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one batch into all layers without quality checks; marts aggregate only that batch."""
    plan = Plan.load(options.plan)
    run_batch(spark, plan, options.raw, options.lake, **_lake_options(spark, options))


def _load_bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate raw records and merge them into bronze."""
    plan = Plan.load(options.plan)
    raw_df = read_raw(spark, options.raw)
    Lake(
        spark, plan, options.lake, raw_df.schema, **_lake_options(spark, options)
    ).load_bronze(raw_df)


def _load_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge valid rows from the bronze table into silver."""
    _open_lake(spark, options).load_silver()


def _load_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the marts from the silver table, then write and publish them."""
    _open_lake(spark, options).load_gold()


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate one stored layer against its data contracts."""
    _open_lake(spark, options).gate(options.layer)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in bronze and silver."""
    _open_lake(spark, options).compact()


def _roll_back_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back deliveries in all layers, restoring overwritten rows from the raw history."""
    lake = _open_lake(spark, options)
    history_path = options.raw
    withdraw(
        lake,
        read_raw(spark, history_path, schema=lake.raw_schema),
        options.dated_by,
        options.days,
    )


def _release_quarantined(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge quarantined rows whose missing key values are supplied by the repair files."""
    repairs_df = read_raw(spark, options.repairs)
    key_mapping = dict(options.supplied) or SUPPLIED_KEY_COLUMNS
    release(_open_lake(spark, options), repairs_df, key_mapping, options.dated_by)


def _evolve_schema(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new columns from raw files to the layer schemas so that those files can be loaded."""
    _open_lake(spark, options).widened(read_raw(spark, options.raw).schema)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate arbitrary Parquet files against a contract file."""
    Contract.load(options.contract).enforce(read_raw(spark, options.files))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables, and show or save its result."""
    result_df = QUERIES[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _list_queries() -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")


def _lake_options(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    return {
        "serving": ServingDatabase.from_session(spark),
        "null_safe": options.null_safe,
    }


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake.open(
        spark, Plan.load(options.plan), options.lake, **_lake_options(spark, options)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, metavar="URI", help="the folder of the layers"
    )
    lake_parser.add_argument(
        "--plan", default=PLAN_FILE, metavar="FILE", help="default: taxi trips"
    )
    lake_parser.add_argument(
        "--null-safe", action="store_true", help="let null match null in keys"
    )
    raw_parser = argparse.ArgumentParser(add_help=False)
    raw_parser.add_argument(
        "--raw", required=True, metavar="PATTERN", help="the raw Parquet files"
    )

    parser = argparse.ArgumentParser(prog="lakerefine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[*parents, session_parser], help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_pipeline, raw_parser, lake_parser)
    resume_group = run_parser.add_mutually_exclusive_group()
    resume_group.add_argument(
        "--run-id", help="a retry under the same id skips the finished steps"
    )
    resume_group.add_argument(
        "--new-files-only",
        action="store_true",
        help="skip the files that such a run has loaded",
    )
    run_parser.add_argument(
        "--quarantine-null-keys",
        action="store_true",
        help="set rows with incomplete keys aside",
    )
    add_command("batch", _load_batch, raw_parser, lake_parser)
    add_command("bronze", _load_bronze, raw_parser, lake_parser)
    add_command("silver", _load_silver, lake_parser)
    add_command("gold", _load_gold, lake_parser)
    add_command("gate", _gate, lake_parser).add_argument("layer", choices=LAYERS)
    add_command("compact", _compact, lake_parser)
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--dated-by", default=DELIVERY_DATE, metavar="COLUMN", help="the delivery date"
    )
    withdraw_parser = add_command(
        "withdraw", _roll_back_deliveries, raw_parser, lake_parser, date_parser
    )
    withdraw_parser.add_argument(
        "days", nargs="+", type=date.fromisoformat, metavar="DAY"
    )
    release_parser = add_command(
        "release", _release_quarantined, lake_parser, date_parser
    )
    release_parser.add_argument(
        "repairs", help="Parquet files of keys as delivered, with new values"
    )
    release_parser.add_argument(
        "--supplied",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=COLUMN",
        help="where the repairs hold the value for each key column; default: as for taxi trips",
    )
    add_command("widen", _evolve_schema, raw_parser, lake_parser)
    check_parser = add_command("check", _check)
    check_parser.add_argument("contract", help="a TOML file of checks")
    check_parser.add_argument("files", help="a Parquet folder or file pattern")
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="see 'queries'"
    )
    query_parser.add_argument("folder", help="holds each table as <name>.parquet")
    query_parser.add_argument(
        "--output", metavar="URI", help="a new folder for the whole result"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
