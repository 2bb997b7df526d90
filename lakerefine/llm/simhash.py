"""SimHash near-duplicate detection using deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs by at most one bit. They therefore share a variant of that segment in which one bit
is a wildcard. Joining on variants finds every candidate pair, and a popcount then verifies it.

A signature is the pair (``fixed``, ``value``): a bit mask and the values of the masked bits.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.arrays import run_offsets
from lakerefine.llm.components import (
    EDGES_PER_TASK,
    connected_components,
    local_connected_components,
)
from lakerefine.llm.frames import batched_text_udf, pack_row, unpack_row
from lakerefine.operators.joins import GroupFacts, join_on, prepare_join_side
from lakerefine.sources.scratch import materialize

SEED = 42
MAX_BUCKET_SIZE = 4096
VOTES_PER_BATCH = 2**15
_SEGMENT_MASKS_TYPE = "map<string, array<struct<segment: long, wildcards: long>>>"


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half the shingles, so a tie gives 0. Text
    shorter than the shingle size forms one shingle. Null text or text without words hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [_simhash(text or b"", shingle_words) for text in texts.to_pylist()]
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    return batched_text_udf(hash_batch, "long")(text.cast("string").cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_bits`` are connected, and ``component_id`` is the
    minimum id in the connected component. Rows with null or empty text, or a null id, are clustered
    like any other. ``component_id`` is null only if every id in the component is null.
    """
    clustered_df = _with_cluster_representative(
        docs, shingle_words, max_bits, bucket_limit
    )
    return clustered_df.select(
        "own.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from :func:`cluster_near_duplicates`.

    Ties on the id are broken by a hash of the text, then by a hash of all columns.
    """
    clustered_df = _with_cluster_representative(
        docs, shingle_words, max_bits, bucket_limit
    )
    keep_flags = (
        clustered_df.filter("members > 1")
        .groupBy("own", F.expr("own = first AS stays"))
        .count()
    )
    keep_flags = prepare_join_side(
        keep_flags.filter("NOT stays OR count > 1").select("own.*", "stays")
    )
    keyed_df = docs.select(pack_row(docs), _row_sort_key()).select("row", "own.*")
    join_keys = keyed_df.columns[1:]
    unique_df = join_on(keyed_df, keep_flags, join_keys, "left_anti").select("row")
    if keep_flags.filter("stays").isEmpty():
        return unpack_row(unique_df)
    tied_groups = join_on(
        keyed_df, keep_flags.filter("stays"), join_keys, "left_semi"
    ).groupBy(join_keys)
    deduplicated_df = tied_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unpack_row(unique_df.union(deduplicated_df.select("row")))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_bits: int = 3, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that span each near-duplicate cluster.

    A signature bucket with more than ``bucket_limit`` members is not searched directly. Its free
    bits are segmented again until the buckets are small enough, which does not lose any matches.
    """
    if not 0 <= max_bits < 32 or bucket_limit < 2 ** (max_bits // 2 + 2):
        raise ValueError(
            f"cannot search within {max_bits} bits in buckets of {bucket_limit}"
        )
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("fixed")
    )
    masks, candidates = [0], None
    while masks:
        # The number of bit masks depends only on max_bits, not on the data.
        segment_masks = json.dumps(
            {fixed: list(_segment_masks(fixed, max_bits)) for fixed in masks}
        )
        segment_masks = F.from_json(F.lit(segment_masks), _SEGMENT_MASKS_TYPE)[
            F.col("fixed").cast("string")
        ]
        segments = pending_df.select("fingerprint", F.inline(segment_masks))
        signatures = _explode_signatures(segments)

        # A bucket combines two segment values, so it can only overflow if one exceeds half the limit.
        segment_values = segments.withColumn(
            "fingerprint", F.expr("fingerprint & segment")
        )
        frequent_values = segment_values.groupBy(
            "segment", "wildcards", "fingerprint"
        ).count()
        frequent_values = materialize(
            frequent_values.filter(F.col("count") > bucket_limit // 2)
        )
        masks = []
        if not frequent_values.isEmpty():
            size = F.sum("count").alias("size")
            hot_buckets = (
                _explode_signatures(frequent_values).groupBy("fixed", "value").agg(size)
            )
            joined_df = GroupFacts.of(hot_buckets, ["fixed", "value"], "size").attach(
                signatures, "left"
            )
            pending_df = joined_df.filter("size IS NOT NULL").select(
                "fingerprint", "fixed"
            )
            pending_df = materialize(pending_df.distinct())
            masks = [
                row.fixed for row in pending_df.select("fixed").distinct().collect()
            ]
            signatures = joined_df.filter("size IS NULL")
        signatures = signatures.select("fixed", "fingerprint")
        candidates = signatures if candidates is None else candidates.union(signatures)

    bucket_key = F.xxhash64("fixed", F.expr("fingerprint & fixed"))
    buckets = candidates.repartition(bucket_key).select(
        bucket_key.alias("bucket"), "fingerprint"
    )
    self_join = partial(_join_buckets, max_bits)
    return (
        buckets.sortWithinPartitions("bucket")
        .mapInArrow(self_join, "a long, b long")
        .distinct()
    )


def _row_sort_key() -> Column:
    """Build the within-cluster sort key, using a text hash to break ties on duplicate or null ids."""
    return F.expr(
        "struct(doc_id IS NULL AS unnumbered, doc_id, xxhash64(text) AS digest) AS own"
    )


def _with_cluster_representative(
    docs: DataFrame, shingle_words: int, max_bits: int, bucket_limit: int
) -> DataFrame:
    df = docs.select(
        _row_sort_key(), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    df = materialize(df)
    agg_exprs = [F.min("own").alias("own"), F.sum("copies").alias("copies")]
    distinct_df = materialize(
        df.withColumn("copies", F.lit(1)).groupBy("fingerprint").agg(*agg_exprs)
    )

    labels = connected_components(
        find_near_duplicate_edges(distinct_df, max_bits, bucket_limit)
    ).toDF("fingerprint", "label")
    duplicates = distinct_df.join(labels, "fingerprint", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    clusters = (
        duplicates.groupBy("label").agg(*agg_exprs).toDF("label", "first", "members")
    )
    representatives = (
        GroupFacts.of(clusters, ["label"], "members")
        .attach(duplicates)
        .drop("label", "own")
    )
    df = GroupFacts.of(representatives, ["fingerprint"], "copies").attach(df, "left")
    return df.withColumn("first", F.coalesce("first", "own"))


def _segment_masks(fixed_mask: int, max_bits: int) -> Iterator[dict[str, int]]:
    """Split the free bits into segments, yielding each one's mask with and without the fixed bits."""
    free_bits = [bit for bit in np.int64(1) << np.arange(64) if not bit & fixed_mask]
    for bits in np.array_split(free_bits, max_bits // 2 + 1):
        wildcard_mask = int(np.bitwise_or.reduce(bits))
        yield {"segment": fixed_mask | wildcard_mask, "wildcards": wildcard_mask}


def _explode_signatures(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per variant with a single wildcard bit."""
    return (
        segments.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(wildcards, bit) = 1")
        .withColumn("fixed", F.expr("segment ^ shiftleft(1L, bit)"))
        .withColumn("value", F.expr("fingerprint & fixed"))
        .drop("segment", "wildcards", "bit")
    )


def _join_buckets(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-join a sorted partition with itself, keeping a spanning forest of the verified pairs."""
    carryover = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        carryover = rows[:, last_bucket_start:]
        yield _spanning_forest(*rows[:, :last_bucket_start], max_bits)
    yield _spanning_forest(*carryover, max_bits)


def _spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    bounds = run_offsets(buckets)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    left, offset = np.arange(len(fingerprints)), 1
    pairs = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    while len(left := left[left + offset < bucket_ends[left]]):
        a = fingerprints[left]
        b = fingerprints[left + offset]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        pairs.append(np.stack([a[is_match], b[is_match]]))
        offset = offset + 1
        n_buffered = n_buffered + is_match.sum()
        if n_buffered > EDGES_PER_TASK:
            pairs = [np.stack(local_connected_components(*np.hstack(pairs)))]
            n_buffered = 0
    nodes, roots = local_connected_components(*np.hstack(pairs))
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()
