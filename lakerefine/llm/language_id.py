"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same size and hash functions
and are stored together, with one bit per language in each row. ANDing the rows for an n-gram
therefore gives a bitmask of the languages that contain it, at one lookup per eight languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
    iter_row_slices,
    struct_array,
)
from lakerefine.llm.characters import (
    fold_case,
    is_word_character,
    to_padded_strings,
    encode_symbols,
)
from lakerefine.llm.frames import (
    batched_text_udf,
    text_or_empty,
    deterministic_uniform,
    with_struct_fields,
)
from lakerefine.sources.scratch import staged

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)
NUM_HASHES = 2
BITS_PER_NGRAM = 16
# An n-gram is added to a language's filter if its relative frequency is at least MIN_SHARE, which
# caps each filter at a million n-grams, and if it is at most MAX_RIVALRY times as frequent in any
# other language, which excludes noise such as foreign-language quotations.
MIN_SHARE = 1e-6
MAX_RIVALRY = 8
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``slices[p, r]`` holds bit ``r`` of filters ``8 * p`` through ``8 * p + 7``.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        strings = to_padded_strings(texts)
        num_texts = len(strings)
        index_bits = self.slices.shape[1].bit_length() - 1
        mask_counts = np.zeros((len(self.slices), (num_texts + 1) * 256))
        for hashes, text_ids in _hash_ngrams(strings):
            probes = [
                (hashes >> shift).view(np.int64) & (2**index_bits - 1)
                for shift in _hash_shifts(index_bits)
            ]
            for bit_slice, histogram in zip(self.slices, mask_counts):
                mask = np.bitwise_and.reduce([bit_slice[probe] for probe in probes])
                histogram += np.bincount(
                    text_ids * 256 + mask, minlength=len(histogram)
                )

        mask_counts = mask_counts.reshape(len(self.slices), -1, 256)[:, :num_texts]
        mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hit_counts = np.hstack(mask_counts @ mask_bits)[:, : len(self.languages)]
        hit_rates = hit_counts / np.maximum(
            mask_counts[0].sum(axis=1, keepdims=True), 1
        )
        # Correct the hit rates for each filter's known false positive rate.
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in strings])
        lang_ids = np.where(has_letters, scores.argmax(axis=1), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            score=scores.max(axis=1).clip(0, 1) * has_letters,
        )


def fit_filters(
    labelled_docs: DataFrame, docs_per_language: int = 5000
) -> LanguageFilters:
    """Fit language filters on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many.
    The filters use at most 2 MiB per language. With no training data, every prediction is ``und``.
    """
    train_df = labelled_docs.select("doc_id", "text", F.col("lang").cast("string"))
    train_df = train_df.filter("lang IS NOT NULL")
    doc_counts = dict(train_df.groupBy("lang").count().collect())
    sample_df = train_df.filter(
        deterministic_uniform(F.col("doc_id"), "language") * _lookup_by_lang(doc_counts)
        < docs_per_language
    )
    counts_df = sample_df.select("lang", text_or_empty().alias("text"))
    counts_df = counts_df.mapInArrow(_count_ngrams, "lang string, ngram long, n long")
    with staged(
        counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ) as counts_df:
        totals = counts_df.groupBy("lang").agg(F.sum("n"), F.count("*")).collect()
        if not totals:
            return LanguageFilters(
                (UNDETERMINED,), np.zeros((1, 2), np.uint8), np.zeros(1)
            )
        languages = sorted(
            (lang for lang, _, _ in totals), key=lambda lang: (-doc_counts[lang], lang)
        )
        capacity = min(
            max(num_distinct for _, _, num_distinct in totals), round(1 / MIN_SHARE)
        )
        index_bits = (BITS_PER_NGRAM * capacity - 1).bit_length()

        frequency = F.col("n") / _lookup_by_lang(
            {lang: total for lang, total, _ in totals}
        )
        lang_id = _lookup_by_lang(
            {lang: lang_id for lang_id, lang in enumerate(languages)}
        ).cast("int")
        probes = [
            F.shiftright("ngram", s).bitwiseAND(2**index_bits - 1)
            for s in _hash_shifts(index_bits)
        ]
        set_bits = (
            counts_df.select("ngram", lang_id.alias("number"), frequency.alias("share"))
            .filter(F.col("share") >= MIN_SHARE)
            .withColumn("highest", F.expr("max(share) OVER (PARTITION BY ngram)"))
            .filter(F.col("share") * MAX_RIVALRY >= F.col("highest"))
            .select("number", F.explode(F.array(*probes)).alias("row"))
            .groupBy(F.expr("number DIV 8").alias("slice"), "row")
            .agg(F.expr("bit_or(shiftleft(1, number % 8))").alias("mask"))
            .toArrow()
        )
    slices = np.zeros((-(-len(languages) // 8), 2**index_bits), np.uint8)
    slices[set_bits["slice"].to_numpy(), set_bits["row"].to_numpy()] = set_bits[
        "mask"
    ].to_numpy()
    fill_ratios = [
        (slices[lang_id // 8] >> lang_id % 8 & 1).mean()
        for lang_id in range(len(languages))
    ]
    return LanguageFilters(
        tuple(languages), slices, np.array(fill_ratios) ** NUM_HASHES
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``.

    The score is the fraction of the text's n-grams found in that language's filter, corrected for
    false positives. Prediction uses the full text and no other column. Text that is null or has no
    letters gets ``und`` with score 0. Ties are broken by most labelled documents, then by name.
    """
    predict_udf = batched_text_udf(
        filters.predict, "lang_pred string, score double", 2**16
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def _hash_shifts(index_bits: int) -> list[int]:
    """Return the shifts that extract each filter hash as a separate bit field of one 64-bit hash."""
    return [64 - index_bits * (i + 1) for i in range(NUM_HASHES)]


def _lookup_by_lang(values_by_lang: dict[str, int]) -> Column:
    literals = (F.lit(item) for pair in values_by_lang.items() for item in pair)
    return F.create_map(*literals).cast("map<string, long>")[F.col("lang")]


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram order.

    N-grams that cross a text boundary get the sentinel index ``len(texts)``.
    """
    symbols, offsets = encode_symbols(
        texts, lambda c: ord(fold_case(c)) if is_word_character(c) else _SPACE
    )
    keep = symbols != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[offsets[:-1]] = True
    keep = np.flatnonzero(keep)
    symbols = symbols[keep]
    offsets = np.searchsorted(keep, offsets)

    text_ids = offsets_to_row_indices(offsets)
    hashes = np.ones(len(symbols) + 1, np.uint64)
    for order in range(1, max(NGRAM_ORDERS) + 1):
        hashes = (hashes[:-1] + symbols[order - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if order in NGRAM_ORDERS:
            tail_lengths = np.minimum(order - 1, np.diff(offsets))
            text_ids[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = len(
                texts
            )
            yield hashes, text_ids[: len(hashes)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in iter_row_slices(flatten_bytes(texts)[1], 2**20):
                strings = [
                    s
                    for s in to_padded_strings(texts[block])
                    if any(map(str.isalpha, s))
                ]
                hashes = [
                    order_hashes[text_ids < len(strings)]
                    for order_hashes, text_ids in _hash_ngrams(strings)
                ]
                ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"lang": langs, "ngram": ngrams.view(np.int64), "n": counts}
                )
