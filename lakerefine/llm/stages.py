"""Pipeline stages that transform raw documents into token ids.

Each stage takes a Spark session, the previous stage's output, and the data directory, from which it
may read labelled examples. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import corpus
from lakerefine.llm.bpe import encode_and_decode
from lakerefine.llm.frames import pack_row, text_or_empty, unpack_row
from lakerefine.llm.mixing import fit_mixture, resample
from lakerefine.llm.simhash import drop_near_duplicates
from lakerefine.llm.substring_dedup import remove_duplicate_substrings
from lakerefine.llm.toxicity import drop_toxic
from lakerefine.sources.files import Location, digest
from lakerefine.sources.scratch import ManagedDirectory, create_scratch_dir

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SUCCESS_MARKER = "_finished"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages on ``documents``, checkpointing each result as a Parquet table.

    Tables persist in ``output_dir`` if given, and otherwise for the lifetime of the application. A
    rerun with the same ``output_dir`` skips stages already completed with the same ``data_dir`` and
    upstream stages, so use a new directory when the data or a stage's settings change. Each attempt
    writes to its own directory, so nothing is overwritten and partial output is never read.
    """
    root = Location(spark, output_dir or create_scratch_dir(spark, "stages"))
    docs = corpus.read_documents(spark, data_dir)
    source = Location(spark, data_dir).qualified_uri
    for index, (name, stage) in enumerate(stages, start=1):
        prefix = f"{index}-{name}-{digest(source)}"
        if success_markers := root.matches(f"{prefix}-*/{SUCCESS_MARKER}"):
            table = success_markers[0].parent
        else:
            result = stage(spark, docs, data_dir)
            table = ManagedDirectory(root, prefix).location
            result.write.mode("append").parquet(table.uri)
            (table / SUCCESS_MARKER).touch()
        docs = spark.read.parquet(table.uri)
        source = table.name
        log.info("The result of %s is in %s", name, table.uri)
    return docs


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null, empty and duplicate texts are retained."""
    return drop_toxic(docs, corpus.train_toxicity_lexicon(spark, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the minimum id in each cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop emptied documents, and recompute ``n_chars``.

    Null and empty texts are unchanged. Rows with the same id are not deduplicated against each other.
    """
    deduplicated_df = remove_duplicate_substrings(docs, corpus.MIN_PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large domains. Rates are capped at 1 to avoid reintroducing duplicates.

    Null and empty texts are sampled normally. Rows sharing an id and text are kept or dropped together.
    """
    classifier = corpus.train_domain_classifier(spark, data_dir)
    return resample(
        docs,
        fit_mixture(docs, classifier, flattening=corpus.MIXTURE_SMOOTHING, max_rate=1),
    )


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the original bytes.
    """
    texts = docs.select(pack_row(docs), text_or_empty().alias("text"))
    output_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.col("n_tokens"),
        "round_trips": F.col("decoded") == F.col("text").cast("binary"),
    }
    return unpack_row(
        encode_and_decode(texts, corpus.vocabulary()), output_columns
    ).drop("text")
