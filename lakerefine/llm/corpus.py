"""Table readers, models and settings shared by the corpus queries and pipeline stages.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has 0/1
``quality`` and ``toxic`` labels for a subset of documents, keyed by ``doc_id``. A quarter of the
ids is held out from training for model evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm.bpe import ByteBpe
from lakerefine.llm.domains import DomainClassifier, fit_classifier
from lakerefine.llm.lexicon_learning import learn_lexicon
from lakerefine.llm.token_counts import Tokenizer
from lakerefine.llm.toxicity import Lexicon

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_PASSAGE_BYTES = 50
MIXTURE_SMOOTHING = 0.7
CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return learn_lexicon(read_documents(spark, data_dir), labels_df.filter(~held_out()))


def train_domain_classifier(
    spark: SparkSession, data_dir: str, domain_column: str = "lang"
) -> DomainClassifier:
    """Train a classifier to predict ``domain_column`` from the text, ignoring null labels."""
    docs_df = read_documents(spark, data_dir)
    labels_df = docs_df.filter(~held_out()).select(
        "doc_id", F.col(domain_column).alias("domain")
    )
    return fit_classifier(docs_df, labels_df)


def vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.load(find_tokenizer_file(ENCODING_RANKS, tokenizer_dir))


def load_counting_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    return Tokenizer.load(find_tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))


def find_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in ``tokenizer_dir`` or ``TOKENIZER_DIR``. Only the driver needs access."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir) / filename
