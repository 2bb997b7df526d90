"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Each digest
is inserted into one cell in each of three groups. Subtracting two tables cancels all shared
paragraphs. The remainder is decoded by peeling: a pure cell holds exactly one digest, and removing
that digest from its other cells exposes more pure cells. The required table size therefore scales
with the size of the diff rather than the length of the documents.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifier
from lakerefine.llm.arrays import (
    flatten_values,
    list_array,
    mix64,
    offsets_to_row_indices,
    struct_array,
)
from lakerefine.llm.frames import WORD_PATTERN, pack_row, unpack_row

SKETCH_GROUPS = 3
CELLS_PER_GROUP = 8
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u8")])
_DIFF_SCHEMA = "decoded boolean, removed array<long>, added array<long>, likeness double, cells int"


def fingerprint_versions(
    docs: DataFrame, other_cols: Sequence[str] = (), separator: str = r"\n"
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text`` and compare the text with other versions.

    For each text column in ``other_cols``, ``<name>_fingerprint`` holds its fingerprint and
    ``<name>_difference`` holds the :func:`compare_versions` diff from ``text`` to that column.
    Null text is treated as empty. Rows are processed independently without a shuffle, so duplicate
    rows and null IDs do not affect the result.
    """
    text_cols = ["text", *other_cols]
    digests = (
        paragraph_digests(F.col(quote_identifier(name)), separator)
        for name in text_cols
    )
    version_cols = [f"version{index}" for index in range(len(text_cols))]
    digests_df = docs.select(pack_row(docs), *digests).toDF("row", *version_cols)
    baseline, *versions = map(F.col, version_cols)
    result_cols = {"fingerprint": fingerprint(baseline)}
    for name, version in zip(other_cols, versions):
        result_cols[f"{name}_fingerprint"] = fingerprint(version)
        result_cols[f"{name}_difference"] = compare_versions(baseline, version)
    return unpack_row(digests_df, result_cols)


def paragraph_digests(text: Column, separator: str = r"\n") -> Column:
    """Return the XXH64 digest of each non-blank paragraph, or an empty array for null or empty text.

    When a sketch is built, each repeat of a paragraph gets a distinct digest derived from the
    original.
    """
    paragraphs = F.split(F.coalesce(text.cast("string"), F.lit("")), separator)
    return F.transform(
        F.filter(paragraphs, lambda p: p.rlike(WORD_PATTERN)), lambda p: F.xxhash64(p)
    )


def fingerprint(digests: Column, cells_per_group: int = CELLS_PER_GROUP) -> Column:
    """Return a Base64-encoded, order-independent sketch of a text's paragraph digests."""

    def encode_sketches(digest_lists: pa.Array) -> pa.Array:
        cells = _Sketches.of(digest_lists, cells_per_group).cells
        return pa.array([base64.b64encode(row.tobytes()) for row in cells], pa.string())

    return F.arrow_udf(encode_sketches, "string")(digests)


def compare_fingerprints(
    old: Column, new: Column, cells_per_group: int = CELLS_PER_GROUP
) -> Column:
    """Compute the :func:`compare_versions` struct using only two stored fingerprints.

    If too many paragraphs differ, ``decoded`` is false, ``likeness`` is null and the lists are
    incomplete. A null fingerprint is treated as the fingerprint of an empty text.
    """

    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return _Sketches.parse(old_batch, cells_per_group).difference(
            _Sketches.parse(new_batch, cells_per_group)
        )

    return F.arrow_udf(compare, _DIFF_SCHEMA)(old, new)


def compare_versions(
    old: Column, new: Column, cells_per_group: int = CELLS_PER_GROUP
) -> Column:
    """Diff two digest arrays by subtracting their sketches, doubling the size until they decode.

    Returns a struct with the ``removed`` and ``added`` digests, the number of ``cells`` used,
    ``decoded`` (always true) and ``likeness``, the Jaccard similarity of the paragraphs (1 if both
    texts have none).
    """

    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pending = np.arange(len(old_batch))
        size = cells_per_group
        decoded_rows = []
        results = []
        while len(pending):
            result = _Sketches.of(old_batch.take(pending), size).difference(
                _Sketches.of(new_batch.take(pending), size)
            )
            decoded = result.field("decoded").to_numpy(zero_copy_only=False)
            decoded_rows.append(pending[decoded])
            results.append(result.filter(decoded))
            pending, size = pending[~decoded], 2 * size
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(decoded_rows)))

    return F.arrow_udf(compare, _DIFF_SCHEMA)(old, new)


@dataclass(frozen=True)
class _Sketches:
    """One row of IBLT cells per text. Each cell holds a count, a digest XOR and a checksum XOR."""

    cells: np.ndarray

    @classmethod
    def of(cls, digest_lists: pa.Array, cells_per_group: int) -> "_Sketches":
        digests, offsets = flatten_values(digest_lists)
        rows = offsets_to_row_indices(offsets)
        digests = digests.view(np.uint64)[np.lexsort([digests, rows])]
        # Duplicate paragraphs would cancel under XOR, so salt each with its occurrence index.
        positions = np.arange(len(rows))
        is_first = (digests != np.roll(digests, 1)) | (rows != np.roll(rows, 1))
        occurrence = positions - np.maximum.accumulate(positions * is_first)
        sketches = cls(
            np.zeros((len(digest_lists), SKETCH_GROUPS * cells_per_group), _CELL_DTYPE)
        )
        sketches._add(rows, digests ^ mix64(occurrence.view(np.uint64)), np.int32(1))
        return sketches

    @classmethod
    def parse(cls, fingerprints: pa.Array, cells_per_group: int) -> "_Sketches":
        cells = np.zeros(
            (len(fingerprints), SKETCH_GROUPS * cells_per_group), _CELL_DTYPE
        )
        for row, encoded in enumerate(fingerprints.to_pylist()):
            if encoded is not None:
                cells[row] = np.frombuffer(base64.b64decode(encoded), _CELL_DTYPE)
        return cls(cells)

    def difference(self, other: "_Sketches") -> pa.Array:
        residual = _Sketches(self.cells.copy())
        residual.cells["count"] -= other.cells["count"]
        residual.cells["digests"] ^= other.cells["digests"]
        residual.cells["checks"] ^= other.cells["checks"]
        rows, digests, signs = residual._peel()
        decoded = ~residual.cells.view(np.uint32).any(axis=1)

        changes, change_counts = {}, {}
        for name, sign in (("removed", 1), ("added", -1)):
            offsets = np.searchsorted(rows[signs == sign], np.arange(len(decoded) + 1))
            changes[name] = list_array(digests[signs == sign].view(np.int64), offsets)
            change_counts[name] = np.diff(offsets)
        old_size = self.cells["count"].sum(axis=1) // SKETCH_GROUPS
        intersection_size = old_size - change_counts["removed"]
        union_size = old_size + change_counts["added"]
        similarity = np.where(
            union_size > 0, intersection_size / np.maximum(union_size, 1), 1.0
        )
        return struct_array(
            decoded=decoded,
            **changes,
            likeness=pa.array(similarity, mask=~decoded),
            cells=np.full(len(decoded), self.cells.shape[1], np.int32),
        )

    def _peel(self) -> list[np.ndarray]:
        """Iteratively remove digests from pure cells and return their rows, values and signs."""
        peeled = []
        active_rows = np.arange(len(self.cells))
        while not peeled or len(active_rows):
            cells = self.cells[active_rows]
            rows, columns = np.nonzero(np.abs(cells["count"]) == 1)
            candidates = cells[rows, columns]
            is_pure = candidates["checks"] == _hash(candidates["digests"], 0)
            rows = active_rows[rows[is_pure]]
            candidates = candidates[is_pure]
            _, unique_indices = np.unique(
                candidates["checks"] + rows.view(np.uint64), return_index=True
            )
            rows = rows[unique_indices]
            candidates = candidates[unique_indices]
            self._add(rows, candidates["digests"], -candidates["count"])
            peeled.append((rows, candidates["digests"], candidates["count"]))
            active_rows = np.unique(rows)
        rows, digests, signs = map(np.concatenate, zip(*peeled))
        order = np.lexsort([digests, rows])
        return [rows[order], digests[order], signs[order]]

    def _add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        width = self.cells.shape[1]
        group_size = width // SKETCH_GROUPS
        flat_cells = self.cells.ravel()
        checksums = _hash(digests, 0)
        for group in range(SKETCH_GROUPS):
            # Include the table size in the seed so that a retry does not hit the same collisions.
            indices = (
                rows * width
                + group * group_size
                + (_hash(digests, width + group) % group_size).view(int)
            )
            np.add.at(flat_cells["count"], indices, signs)
            np.bitwise_xor.at(flat_cells["digests"], indices, digests)
            np.bitwise_xor.at(flat_cells["checks"], indices, checksums)


def _hash(digests: np.ndarray, seed: int) -> np.ndarray:
    return mix64(digests + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64))
