"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakerefine.llm.arrays import lengths_to_offsets, concat_ranges
from lakerefine.llm.frames import ARROW_BATCH_BYTES_SETTING
from lakerefine.llm.snippets import anchored_runs
from lakerefine.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from lakerefine.llm.suffix_sort import sort_suffixes
from tests import support
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan


def reference_substring_dedup(rows, width):
    def iter_windows(data):
        return enumerate(
            data[pos : pos + width] for pos in range(len(data) - width + 1)
        )

    rows = [
        (doc_id, (doc_id is None, doc_id or 0), (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in rows:
        for _, window in iter_windows(data):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, data in rows:
        duplicate_mask = bytearray(len(data))
        for pos, window in iter_windows(data):
            if min_rank_by_window[window] < rank:
                duplicate_mask[pos : pos + width] = b"\1" * width
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        ), spans, sum(duplicate_mask), len(data)


def make_overlapping_rows():
    rng = random.Random(1)
    source = random_sentence("source", 400, "abcé語")
    rows = []
    for doc_id in rng.sample(range(200), 120):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(4))]
        substrings = [
            source[pos : pos + rng.choice([20, 30, 49, 50, 51, 200])] for pos in starts
        ]
        rows.append((doc_id, random_sentence(doc_id, 2).join(substrings)))
    return rows + [
        (201, "ab" * 300),
        (202, "x" + "ba" * 40),
        (203, "z" * 49),
        (204, "z" * 50),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([b"a" * 19, b"a", b"\xff", b"\0"])), st.integers(1, 60))
def test_suffixes_are_sorted_within_groups(chunks, depth):
    data = b"".join(chunks)
    starts = np.arange(max(len(data) - depth + 1, 0))
    group_offsets = np.array([0, len(starts) // 3, len(starts)])
    order, run_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, group_offsets, depth
    )
    keys = [(pos >= group_offsets[1], data[pos : pos + depth]) for pos in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(run_offsets[1:-1]) == [
        i for i in range(1, len(keys)) if keys[i] != keys[i - 1]
    ]


@pytest.mark.parametrize("width", [1, 7, 50, 100])
def test_runs_cover_each_window_once_and_identical_windows_share_anchor(width):
    texts = [
        random_sentence(1, 12_000).encode(),
        b"",
        b"short",
        b"a" * 500,
        random_sentence(1, 300).encode(),
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = anchored_runs(np.frombuffer(data, np.uint8), offsets, width)
    starts = concat_ranges(runs.starts, runs.windows)
    anchor_by_window = {}
    assert list(starts) == [
        pos
        for start, stop in pairwise(offsets)
        for pos in range(start, stop - width + 1)
    ]
    for pos, anchor in zip(starts, np.repeat(runs.anchors, runs.windows)):
        assert anchor_by_window.setdefault(data[pos : pos + width], anchor) == anchor


@pytest.mark.parametrize("width, hot_anchor", [(50, 200_000), (50, 3), (9, 20)])
def test_duplicate_spans_match_brute_force_with_and_without_hot_anchor_splitting(
    spark, width, hot_anchor
):
    rows = make_overlapping_rows() + EDGE_CASE_ROWS
    result_df = find_duplicate_substrings(
        documents(spark, rows), width, block_bytes=80_000, hot_anchor=hot_anchor
    )
    with support.settings(spark, {ARROW_BATCH_BYTES_SETTING: "4k"}):
        assert_rows(result_df, reference_substring_dedup(rows, width))
    final_plan = physical_plan(result_df).split("== Initial Plan")[0]
    assert len(re.findall(r"\+- Exchange .*REPARTITION_BY_NUM", final_plan)) == 1


def test_removal_preserves_valid_utf8_and_drops_only_fully_duplicated_documents(spark):
    shared_text = random_sentence("shared", 60)
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"aǩ{shared_text}èb"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    passthrough_values = ["mine"] * (len(docs_df.columns) - 2)
    deduped_df = remove_duplicate_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df,
        [(*row, *passthrough_values) for row in [rows[0], (2, "ab"), *rows[3:]]],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_duplicate_substrings(documents(spark, [])), [])
