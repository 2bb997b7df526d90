"""Exact substring deduplication across documents, using partitioned suffix arrays.

Shuffling every suffix would move fifty times the corpus size. Instead, documents are partitioned
once into blocks, and a second partitioning into buckets co-locates identical byte windows:

1. Each block sends four bytes per distinct anchor (see ``snippets``) to the anchor's bucket, which
   returns the anchors that occur more than once. Only these can belong to a duplicate.
2. Each block sends its distinct snippets for those anchors. The bucket sorts their suffixes
   (see ``suffix_sort``) and returns the windows that also occur in an earlier document.
3. Each block removes those windows.

Hashes are used only for partitioning; windows are compared byte for byte. Snippets are deduplicated
before the shuffle, so even a very common passage is sent only once per block. To limit skew, the
windows of a hot anchor are partitioned individually by their full content.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakerefine.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
    struct_array,
)
from lakerefine.llm.frames import limit_arrow_batch_size, pack_row, unpack_row
from lakerefine.llm.snippets import (
    MAX_WINDOWS,
    WindowRuns,
    anchored_runs,
    record_width,
    single_windows,
    snippet_records,
)
from lakerefine.llm.suffix_sort import sort_suffixes

SUFFIXES_PER_SORT = 2**16
MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "block int, bucket int, tags array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = "block int, bucket int, shared array<int>, hot array<int>"
_SNIPPETS_SCHEMA = (
    "block int, bucket int, tags array<int>, first_ids array<bigint>, records binary"
)
_DUPLICATES_SCHEMA = "block int, bucket int, repeated array<int>"
_RESULT_SCHEMA = "kept_bytes binary, spans array<struct<start: bigint, stop: bigint>>, n_removed bigint"


def find_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**23,
    hot_anchor: int = 200_000,
) -> DataFrame:
    """Find substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns every row, with ``text`` replaced by ``kept_bytes`` (the remaining UTF-8, possibly split
    mid-character), ``spans`` (the maximal removed byte ranges), ``n_removed`` and ``n_bytes``.
    Matches are based on the original text and never span documents. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and null ids sort last.

    Each task holds about ``block_bytes`` of text, plus the longest document, and needs up to twenty
    times that in memory; larger blocks produce fewer, larger shuffle records. Anchors that occur
    more than ``hot_anchor`` times are split across buckets. Neither setting affects the result.
    """
    deduped_df = _cut(docs, min_bytes, block_bytes, hot_anchor, whole_characters=False)
    result_cols = {name: F.col(name) for name in ("kept_bytes", "spans", "n_removed")}
    n_bytes = F.octet_length("kept_bytes") + F.col("n_removed")
    return unpack_row(deduped_df, result_cols | {"n_bytes": n_bytes}).drop("text")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**23,
    hot_anchor: int = 200_000,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_substrings`, preserving the input columns.

    Spans are extended to character boundaries so that the text remains valid UTF-8. Documents that
    become empty are dropped; those that were already null or empty are returned unchanged.
    """
    deduped_df = _cut(docs, min_bytes, block_bytes, hot_anchor, whole_characters=True)
    retained_df = deduped_df.filter("n_removed = 0 OR octet_length(kept_bytes) > 0")
    return unpack_row(
        retained_df,
        {"text": F.when(F.col("row.text"), F.col("kept_bytes").cast("string"))},
    )


def _cut(
    docs: DataFrame,
    window_bytes: int,
    block_bytes: int,
    hot_anchor: int,
    whole_characters: bool,
) -> DataFrame:
    if window_bytes < 1:
        raise ValueError("min_bytes must be positive")
    n_bytes, n_rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    estimated_bytes = (n_bytes or 0) + 64 * n_rows
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(estimated_bytes / block_bytes),
        min(4 * parallelism, estimated_bytes // 2**19),
        1,
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(2 * n_blocks, max(n_blocks, 2 * parallelism), 4 * shuffle_partitions)
    limit_arrow_batch_size(docs.sparkSession)
    tasks = _DedupTasks(window_bytes, n_blocks, hot_anchor, whole_characters)

    # All three passes reuse this shuffle. In the packed row, text is replaced by a not-null flag.
    def group_by_block():
        blocks_df = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
            .cast("int")
            .alias("block"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
            F.col("text").cast("string").cast("binary").alias("bytes"),
            pack_row(docs).withField("text", F.isnotnull("text")).alias("row"),
        )
        return blocks_df.repartition(n_tasks, "block").groupBy("block")

    anchors_df = group_by_block().applyInArrow(
        lambda block: tasks.count_anchors(block), _ANCHORS_SCHEMA
    )
    shared_df = anchors_df.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.find_shared(bucket), _SHARED_ANCHORS_SCHEMA
    )
    snippets = group_by_block().cogroup(shared_df.groupBy("block"))
    snippets = snippets.applyInArrow(
        lambda block, anchors: tasks.send_snippets(block, anchors), _SNIPPETS_SCHEMA
    )
    duplicates_df = snippets.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.search(bucket), _DUPLICATES_SCHEMA
    )
    bucket_results_df = shared_df.unionByName(duplicates_df, allowMissingColumns=True)

    row_schema = docs.select(
        pack_row(docs).withField("text", F.isnotnull("text")).alias("row")
    ).schema
    output_schema = StructType([*row_schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    cogrouped = group_by_block().cogroup(bucket_results_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, results: tasks.cut(block, results), output_schema
    )


@dataclass(frozen=True)
class _Snippets:
    """A block's candidate duplicate runs and their distinct snippets, sorted by anchor key."""

    runs: WindowRuns
    ids: np.ndarray
    snippet_of_run: np.ndarray
    keys: np.ndarray
    first_ids: np.ndarray
    records: np.ndarray


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps. An anchor key packs the bucket (high bits) and a 32-bit tag (low)."""

    window: int
    buckets: int
    hot_anchor: int
    whole_characters: bool

    def count_anchors(self, block: pa.Table) -> pa.Table:
        runs = anchored_runs(*flatten_bytes(block["bytes"]), self.window)
        keys, counts = np.unique(self._keys(runs), return_counts=True)
        return _group_by_bucket(block, keys, counts=counts.astype(np.int32))

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        tags, offsets = flatten_values(anchor_counts["tags"])
        anchor_ids = pa.array(tags).dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchor_ids, flatten_values(anchor_counts["counts"])[0])[
            anchor_ids
        ]
        result = anchor_counts.select(["block", "bucket"])
        for name, mask in (
            ("shared", totals > 1),
            ("hot", totals > max(self.hot_anchor, 1)),
        ):
            tag_lists = list_array(tags[mask], lengths_to_offsets(mask)[offsets])
            result = result.append_column(name, tag_lists)
        return result.filter(pc.greater(pc.list_value_length(result["shared"]), 0))

    def send_snippets(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        snippets = self._snippets(_sort_block(block), shared_anchors)
        bounds = run_offsets(snippets.keys >> 32)
        codec = pa.Codec("zstd", 1)
        compressed = [
            codec.compress(snippets.records[start:stop], True)
            for start, stop in zip(bounds, bounds[1:])
        ]
        result = _group_by_bucket(block, snippets.keys, first_ids=snippets.first_ids)
        return result.append_column("records", pa.array(compressed, pa.binary()))

    def search(self, snippets: pa.Table) -> pa.Table:
        """Return a bitmask per snippet of the windows that also occur in an earlier document."""
        release_memory()
        width = record_width(self.window)
        codec = pa.Codec("zstd")
        tags, offsets = flatten_values(snippets["tags"])
        doc_ids = flatten_values(snippets["first_ids"])[0]
        records = np.empty((len(tags), width), np.uint8)
        for blob, start, stop in zip(snippets["records"], offsets, offsets[1:]):
            decompressed = codec.decompress(blob.as_buffer(), (stop - start) * width)
            records[start:stop] = np.frombuffer(decompressed, np.uint8).reshape(
                -1, width
            )

        anchor_order = np.argsort(tags)
        anchor_offsets = run_offsets(tags[anchor_order])
        duplicate_masks = np.empty(len(tags), np.uint32)
        for batch in iter_row_slices(anchor_offsets, SUFFIXES_PER_SORT):
            bounds = anchor_offsets[batch.start : batch.stop + 1]
            indices = anchor_order[bounds[0] : bounds[-1]]
            duplicate_masks[indices] = self._repeated(
                records[indices], doc_ids[indices], bounds - bounds[0]
            )
        mask_lists = list_array(duplicate_masks.view(np.int32), offsets)
        return snippets.select(["block", "bucket"]).append_column(
            "repeated", mask_lists
        )

    def cut(self, block: pa.Table, bucket_results: pa.Table) -> pa.Table:
        block = _sort_block(block)
        data, offsets = flatten_bytes(block["bytes"])
        snippets = self._snippets(block, bucket_results)
        duplicate_masks = flatten_values(bucket_results.sort_by("bucket")["repeated"])[
            0
        ].astype(np.uint32)
        is_local_duplicate = snippets.ids > snippets.first_ids[snippets.snippet_of_run]
        masks = np.where(
            is_local_duplicate,
            _full_window_mask(snippets.runs.windows),
            duplicate_masks[snippets.snippet_of_run],
        )
        first_windows = _set_bit_positions(snippets.runs.starts, masks & ~(masks << 1))
        last_windows = _set_bit_positions(snippets.runs.starts, masks & ~(masks >> 1))
        starts = np.sort(first_windows)
        stops = np.sort(last_windows) + self.window
        rows = np.searchsorted(offsets, starts, "right") - 1
        for _ in range(3 if self.whole_characters else 0):
            starts -= (data[starts] >> 6 == 2) & (starts > offsets[rows])
            stops += (data.take(stops, mode="clip") >> 6 == 2) & (
                stops < offsets[rows + 1]
            )

        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]
        rows = rows[is_boundary[:-1]]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        removed_offsets = lengths_to_offsets(stops - starts)[span_offsets]
        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        spans = struct_array(start=starts - offsets[rows], stop=stops - offsets[rows])
        return pa.table(
            {
                "row": block["row"],
                "kept_bytes": binary_array(data[keep_mask], offsets - removed_offsets),
                "spans": list_array(spans, span_offsets),
                "n_removed": np.diff(removed_offsets),
            }
        )

    def _keys(self, runs: WindowRuns) -> np.ndarray:
        bucket = (runs.anchors >> 32) * np.uint64(self.buckets) >> 32
        return (bucket << 32 | runs.anchors & 0xFFFFFFFF).view(np.int64)

    def _snippets(self, block: pa.Table, shared_anchors: pa.Table) -> _Snippets:
        release_memory()
        data, offsets = flatten_bytes(block["bytes"])
        runs = anchored_runs(data, offsets, self.window)
        runs = runs[_is_listed(self._keys(runs), shared_anchors, "shared")]
        is_hot = _is_listed(self._keys(runs), shared_anchors, "hot")
        runs = WindowRuns.concat(
            [runs[~is_hot], single_windows(data, runs[is_hot], self.window)]
        )

        # Identical snippets share an anchor, and the first occurrence is in the earliest document.
        records = snippet_records(data, runs, self.window)
        binary_records = binary_array(
            records.ravel(), np.arange(len(records) + 1) * records.shape[1]
        )
        snippet_ids = binary_records.dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(snippet_ids), prepend=-1)
        )
        keys = self._keys(runs[first_indices])
        key_order = np.argsort(keys, kind="stable")
        rank = np.empty_like(key_order)
        rank[key_order] = np.arange(len(key_order))
        first_indices = first_indices[key_order]
        doc_ids = block["id"].to_numpy()[
            np.searchsorted(offsets, runs.starts, "right") - 1
        ]
        return _Snippets(
            runs,
            doc_ids,
            rank[snippet_ids],
            keys[key_order],
            doc_ids[first_indices],
            records[first_indices],
        )

    def _repeated(
        self, records: np.ndarray, doc_ids: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each snippet's bitmask of duplicate windows.

        Deduplicates whole snippets first, then sorts suffixes only for anchors that have more than
        one distinct snippet.
        """
        width, data = records.shape[1], records.ravel()
        order, snippet_bounds = sort_suffixes(
            data, np.arange(len(records)) * width, anchor_offsets, width
        )
        distinct_indices = order[snippet_bounds[:-1]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[order], snippet_bounds[:-1]), MAX_WINDOWS
        )

        variant_offsets = np.searchsorted(snippet_bounds, anchor_offsets)
        shares_anchor = np.repeat(
            np.diff(variant_offsets) > 1, np.diff(variant_offsets)
        )
        window_counts = records[distinct_indices, -1].astype(np.int64) * shares_anchor
        suffix_offsets = lengths_to_offsets(window_counts)[variant_offsets]
        for batch in iter_row_slices(suffix_offsets, SUFFIXES_PER_SORT):
            bounds = suffix_offsets[batch.start : batch.stop + 1]
            indices = np.arange(
                variant_offsets[batch.start], variant_offsets[batch.stop]
            )
            starts = concat_ranges(
                distinct_indices[indices] * width, window_counts[indices]
            )
            suffix_array, run_bounds = sort_suffixes(
                data, starts, bounds - bounds[0], self.window
            )
            window_indices = concat_ranges(
                indices * MAX_WINDOWS, window_counts[indices]
            )[suffix_array]
            run_min_ids = np.minimum.reduceat(
                min_doc_ids[window_indices], run_bounds[:-1]
            )
            min_doc_ids[window_indices] = np.repeat(run_min_ids, np.diff(run_bounds))

        variant_ids = np.empty_like(order)
        variant_ids[order] = offsets_to_row_indices(snippet_bounds)
        is_duplicate = (
            min_doc_ids.reshape(-1, MAX_WINDOWS)[variant_ids] < doc_ids[:, None]
        )
        masks = np.packbits(is_duplicate, axis=1, bitorder="little").view("<u4").ravel()
        return masks & _full_window_mask(records[:, -1])


def _full_window_mask(window_counts: np.ndarray) -> np.ndarray:
    """Return a bitmask with the lowest ``n`` bits set for each window count ``n``."""
    return ((1 << window_counts.astype(np.int64)) - 1).astype(np.uint32)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort rows so that both passes assign the same snippet indices regardless of shuffle order."""
    return block.sort_by([("id", "ascending"), ("bytes", "ascending")])


def _group_by_bucket(
    block: pa.Table, keys: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Group sorted keys into one row per bucket, with list columns for their tags and values."""
    bounds = run_offsets(keys >> 32)
    buckets = (keys[bounds[:-1]] >> 32).astype(np.int32)
    columns = {"tags": keys.astype(np.int32), **values}
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(buckets)), "bucket": buckets}
        | {
            name: list_array(flat_values, bounds)
            for name, flat_values in columns.items()
        }
    )


def _is_listed(keys: np.ndarray, bucket_results: pa.Table, column: str) -> np.ndarray:
    tags, offsets = flatten_values(bucket_results[column])
    buckets = np.repeat(bucket_results["bucket"].to_numpy(), np.diff(offsets)).astype(
        np.int64
    )
    lookup_keys = pa.array(buckets << 32 | tags.astype(np.uint32))
    return pc.is_in(pa.array(keys), lookup_keys).to_numpy(zero_copy_only=False)


def _set_bit_positions(starts: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return ``start + k`` for each set bit ``k`` in the corresponding mask."""
    positions = [starts[:0]]
    while (is_nonzero := masks != 0).any():
        starts = starts[is_nonzero]
        masks = masks[is_nonzero]
        positions.append(starts + np.bitwise_count(~masks & (masks - 1)))
        masks = masks & (masks - 1)
    return np.concatenate(positions)
