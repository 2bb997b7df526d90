"""Token counting, cached per distinct text and tokenizer.

The cache is a Parquet table of (``content``, ``n_tokens``), partitioned by tokenizer digest. A
count is fully determined by the content and tokenizer digests, so duplicate entries appended by
concurrent jobs are harmless.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm.frames import text_or_empty
from lakerefine.operators.joins import GroupFacts, prepare_join_side
from lakerefine.sources.files import Location
from lakerefine.sources.scratch import materialize

# Part of the tokenizer digest. Increment it to invalidate the cache if a change may affect counts.
COUNTING_VERSION = 1
_LIBRARIES = {".model": sentencepiece, ".json": tokenizers}


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece ``.model`` or ``tokenizers`` ``.json`` tokenizer. Adds no special tokens."""

    kind: str
    definition: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
        return cls(path.suffix, path.read_bytes())

    def counter(self) -> Callable[[str], int]:
        if self.kind == ".model":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def tokenizer_digest(tokenizer: Tokenizer) -> str:
    """Hash the tokenizer definition, library version and counting version into a cache key."""
    version = (
        f"{COUNTING_VERSION} {tokenizer.kind} {_LIBRARIES[tokenizer.kind].__version__} "
    )
    return hashlib.sha256(version.encode() + tokenizer.definition).hexdigest()[:32]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_uri: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates.

    Each distinct text missing from the cache at ``cache_uri`` is eagerly tokenized in full, and its
    count is appended to the cache. Null text is treated as empty, and invalid UTF-8 as U+FFFD;
    nothing else is normalised, since case and whitespace affect the counts.
    """
    spark = docs.sparkSession
    folder = Location(spark, cache_uri) / f"tokenizer={tokenizer_digest(tokenizer)}"
    text = F.make_valid_utf8(text_or_empty())
    content_hash = F.unhex(F.sha2(text, 256)).alias("content")
    row_hash = F.xxhash64("doc_id", "text").alias("holder")
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    hashed_df = materialize(docs.select("doc_id", n_bytes, content_hash, row_hash))

    # Pick one representative row per cache miss to avoid shuffling duplicate texts into one task.
    contents_df = hashed_df.groupBy("content").agg(
        F.min("holder").alias("holder"), F.count("*").alias("n")
    )
    misses_df = contents_df.join(
        _read_cache(spark, folder), "content", "left_anti"
    ).select("holder")
    misses_df = prepare_join_side(misses_df)
    if not misses_df.isEmpty():
        texts_df = docs.select(row_hash, "text").join(misses_df, "holder", "left_semi")
        new_counts_df = texts_df.select(
            content_hash, _count(tokenizer, text).alias("n_tokens")
        ).distinct()
        new_counts_df.write.mode("append").parquet(folder.uri)

    counts_df = (
        contents_df.drop("holder")
        .join(_read_cache(spark, folder), "content")
        .distinct()
    )
    result_df = GroupFacts.of(counts_df, ["content"], "n").attach(hashed_df)
    return result_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cache(spark: SparkSession, folder: Location) -> DataFrame:
    folder.system.mkdirs(folder.path)
    return spark.read.schema("content binary, n_tokens long").parquet(folder.uri)


def _count(tokenizer: Tokenizer, text: Column) -> Column:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = tokenizer.counter()
        for texts in batches:
            yield pa.array([counter(text.as_py()) for text in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)
