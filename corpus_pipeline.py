"""Build a deduplicated, mixed and tokenized training set from raw documents."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakerefine.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("toxicity", stages.without_toxic),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("suffix_array_dedup", stages.without_repeated_passages),
    ("mixing", stages.mixed_to_targets),
    ("bpe_encoding", stages.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, each on the previous stage's full output."""
    return stages.run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, persisting each stage's output so that a retry can resume."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="gets a table per stage; finished ones are not redone"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    stages.log.setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    stages.run_stages(spark, STAGES, options.tables, options.output)


if __name__ == "__main__":
    main()
