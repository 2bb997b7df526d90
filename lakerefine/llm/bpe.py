"""Vectorized byte-level BPE that replays merges over a batch of texts.

Each task pre-tokenizes a few megabytes of text and stores the distinct words as one linked list of
tokens. An inverted index maps each mergeable pair to its positions. Merges are applied in rank
order, each at all of its positions at once, and only the pairs adjacent to a merge are reindexed.
There is no shuffle: a global word list would save little merge work, but would send every word of
the corpus through a join.

Pre-tokenization uses the ``regex`` package's Unicode tables to identify letters and digits. Other
tokenizers may split, and therefore encode, text differently around recently added characters.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    release_memory,
    run_offsets,
    struct_array,
    get_uncached_memory_pool,
)
from lakerefine.llm.frames import batched_text_udf, text_or_empty, with_struct_fields

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 2**23
SPANS_PER_BATCH = 2**14
PAIRS_PER_BATCH = 2**17
NONE = -1


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary in which each token's id is also the rank of the merge that produces it."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), NONE], np.int32),
            pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NONE`` if the pair cannot be merged."""
        return self.pair_ranks[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        spans, text_offsets = self._stretches(texts)
        words, span_offsets = self._words(spans.dictionary)
        release_memory()
        ids = _MergeReplay(self, words.dictionary).run()
        release_memory()
        return _concat_lists(
            _concat_lists(ids, words.indices, span_offsets), spans.indices, text_offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_values(token_ids)
        all_in_range = ((ids >= 0) & (ids < len(self.tokens))).all()
        if not all_in_range or (tokens := self.tokens.take(ids)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return binary_array(data, token_offsets[offsets])

    def _stretches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at safe word boundaries. Return the spans and per-text offsets into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if self.pattern == SPLIT_PATTERN:
            # A match never extends from a visible character into a following space.
            boundaries[1:-1] = (
                (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x80)
            )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        spans = pc.dictionary_encode(
            binary_array(data, boundaries), memory_pool=get_uncached_memory_pool()
        )
        return spans, np.searchsorted(boundaries, offsets)

    def _words(self, spans: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize spans with the pattern. Return the words and per-span offsets into them."""
        split = regex.compile(self.pattern).findall
        word_to_id = defaultdict(count().__next__)
        word_ids, offsets = array("i"), array("i", [0])
        for start in range(0, len(spans), SPANS_PER_BATCH):
            for span in spans.slice(start, SPANS_PER_BATCH).to_numpy(
                zero_copy_only=False
            ):
                word_ids.extend(
                    map(word_to_id.__getitem__, split(span.decode(errors="replace")))
                )
                offsets.append(len(word_ids))
        distinct_words = pa.array(list(word_to_id), pa.large_binary())
        return pa.DictionaryArray.from_arrays(
            np.asarray(word_ids), distinct_words
        ), np.asarray(offsets)


def encode(docs_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text, without special tokens.

    Null text is treated as empty and yields no ids. Among pairs of equal rank, the leftmost is
    merged first. Rows are encoded independently, so duplicate rows and null ids have no effect.
    """
    ids = batched_text_udf(vocabulary.encode, "array<int>", REPLAY_BYTES)(
        text_or_empty()
    )
    return _with_token_count(docs_df.withColumn("token_ids", ids))


def decode(token_ids: Column, vocabulary: ByteBpe) -> Column:
    """Decode token ids to bytes. Null yields empty bytes, and an unknown id raises an error."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.arrow_udf(decode_batch, "binary")(token_ids)


def encode_and_decode(docs_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Like :func:`encode`, but also add the round-tripped bytes as ``decoded`` in the same pass."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    round_trip_udf = batched_text_udf(
        round_trip, "token_ids array<int>, decoded binary", REPLAY_BYTES
    )
    return _with_token_count(
        with_struct_fields(docs_df, round_trip_udf(text_or_empty()))
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def _concat_lists(lists: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    lists = pc.take(lists, indices, memory_pool=get_uncached_memory_pool())
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])


class _MergeReplay:
    """Merge state for distinct words: a linked list of tokens, with ``NONE`` around each word."""

    def __init__(self, vocabulary: ByteBpe, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        self.merged = vocabulary.merged
        self.borders = offsets + np.arange(len(offsets))
        self.token = np.full(self.borders[-1] + 1, NONE, np.int32)
        self.before = np.arange(len(self.token), dtype=np.int32) - 1
        self.after = self.before + 2
        self.word_at = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(self.borders)
        )

        # A word that is already in the vocabulary is never split into bytes.
        word_token_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(NONE).to_numpy()
        )
        is_split = (word_token_ids == NONE)[self.word_at]
        is_split[self.borders[:-1]] = False
        positions = np.flatnonzero(is_split).astype(np.int32)
        split_bytes = data[np.repeat(word_token_ids == NONE, np.diff(offsets))]
        self.token[self.borders[:-1] + 1] = np.where(
            np.diff(offsets), word_token_ids, NONE
        )
        self.token[positions] = vocabulary.byte_ids[split_bytes]

        # The index is keyed by merge rank. An entry is stale once ``rank_at`` no longer matches.
        self.rank_at = np.full_like(self.token, NONE)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for start in range(0, len(positions), PAIRS_PER_BATCH):
            self._index_pairs(positions[start : start + PAIRS_PER_BATCH])

    def run(self) -> pa.Array:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            if len(positions := positions[self.rank_at[positions] == rank]):
                self._merge(rank, np.sort(positions))
        token_positions = np.flatnonzero(self.token != NONE)
        return list_array(
            self.token[token_positions], np.searchsorted(token_positions, self.borders)
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = positions
        word_ids = self.word_at[positions]
        if (same_word := word_ids[1:] == word_ids[:-1]).any():
            may_conflict = np.append(same_word, False) | np.append(False, same_word)
            left = np.sort(
                np.append(left[~may_conflict], self._in_turn(rank, left[may_conflict]))
            )
        right = self.after[left]
        self.token[left], self.token[right], self.rank_at[right] = rank, NONE, NONE
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        predecessors = self.before[left]
        predecessors = predecessors[np.append(True, predecessors[1:] != left[:-1])]
        self._index_pairs(
            np.concatenate([predecessors, positions[self.token[positions] != NONE]])
        )

    def _in_turn(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Select the pairs that sequential BPE (lowest rank, then leftmost) would merge next."""
        # In a run of overlapping pairs, merge every other pair.
        indices = np.arange(len(left))
        overlaps = np.append(False, self.after[left[:-1]] == left[1:])
        left = left[(indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0]
        word_ids = self.word_at[left]

        # If a merge creates a lower-rank pair, defer the rest of the word until that is merged.
        merged_ids = np.full_like(left, rank)
        successors = self.after[self.after[left]]
        is_adjacent = np.append(False, successors[:-1] == left[1:])
        left_ranks = self.merged(
            np.where(is_adjacent, rank, self.token[self.before[left]]), merged_ids
        )
        new_ranks = np.stack(
            [left_ranks, self.merged(merged_ids, self.token[successors])]
        )
        creates_lower_rank = ((new_ranks != NONE) & (new_ranks < rank)).any(axis=0)
        deferred_word_ids = np.maximum.accumulate(
            np.where(creates_lower_rank, word_ids, NONE)
        )
        return left[np.append(True, deferred_word_ids[:-1] != word_ids[1:])]

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self.merged(self.token[positions], self.token[self.after[positions]])
        self.rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:stop])
