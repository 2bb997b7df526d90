"""Queries that apply each operator to all documents in a data directory (see ``corpus``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import corpus
from lakerefine.llm.bpe import encode_and_decode
from lakerefine.llm.corpus import held_out, read_documents
from lakerefine.llm.language_id import fit_filters, identify_language
from lakerefine.llm.licenses import scan_licenses
from lakerefine.llm.mixing import fit_mixture
from lakerefine.llm.quality_rules import clean_lines, find_boilerplate_lines
from lakerefine.llm.simhash import cluster_near_duplicates
from lakerefine.llm.substring_dedup import find_duplicate_substrings
from lakerefine.llm.token_counts import count_tokens
from lakerefine.llm.toxicity import score_toxicity
from lakerefine.sources.scratch import create_scratch_dir

CACHE_SETTING = "spark.lakerefine.tokenCountCache"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained without the held-out documents."""
    filters = fit_filters(read_documents(spark, data_dir).filter(~held_out()))
    predictions = identify_language(_texts(spark, data_dir), filters)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _texts(spark, data_dir), corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the model's context length.

    ``spark.lakerefine.tokenCountCache`` sets the cache directory. If unset, each call uses its own.
    """
    cache_dir = spark.conf.get(CACHE_SETTING, None) or create_scratch_dir(
        spark, "token-counts"
    )
    counts = count_tokens(
        _texts(spark, data_dir),
        corpus.load_counting_tokenizer(tokenizer_dir),
        cache_dir,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > corpus.CONTEXT_TOKENS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    return encode_and_decode(
        _texts(spark, data_dir), corpus.vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, domain: str = "lang"
) -> DataFrame:
    """Compute per-document sampling rates that upsample small domains at a fixed total word count.

    ``posteriors`` and ``target_shares`` follow the order of ``domains``.
    """
    classifier = corpus.train_domain_classifier(spark, data_dir, domain)
    mixture = fit_mixture(
        _texts(spark, data_dir), classifier, flattening=corpus.MIXTURE_SMOOTHING
    )
    total_tokens = sum(mixture.wanted.values()) or 1
    return mixture.rates.withColumns(
        {
            "domains": F.lit(list(mixture.wanted)),
            "target_shares": F.lit(
                [tokens / total_tokens for tokens in mixture.wanted.values()]
            ),
        }
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pass/fail flag and quality metrics after line-level filtering."""
    docs = _texts(spark, data_dir)
    cleaned_df = clean_lines(docs, find_boilerplate_lines(docs))
    n_removed = F.expr(
        "aggregate(map_values(removed_lines), 0L, (total, n) -> total + n)"
    )
    summary_columns = {
        "n_removed_lines": n_removed,
        "clean_sha256": F.sha2("clean_text", 256),
    }
    return cleaned_df.withColumns(summary_columns).drop(
        "text", "clean_text", "removed_lines"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spans removed from each document for sharing 50 bytes with an earlier one."""
    return find_duplicate_substrings(
        _texts(spark, data_dir), corpus.MIN_PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a lexicon trained without the held-out labels."""
    scored_df = score_toxicity(
        _texts(spark, data_dir), corpus.train_toxicity_lexicon(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, and report how much of each license text matches."""
    return scan_licenses(_texts(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
