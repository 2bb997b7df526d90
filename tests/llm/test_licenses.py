"""Tests that license templates match at any offset, subject to a shingle containment threshold."""

import re

import pytest

from lakerefine.llm.licenses import (
    LicenseTemplate,
    bands_needed,
    load_templates,
    scan_licenses,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, disable_broadcast_joins


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    licensed_texts = [
        (
            template,
            f"{random_sentence(n, n)} {template.text.upper()} {random_sentence(n, n % 2 * 9)}",
        )
        for template in load_templates()
        for n in range(7)
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(licensed_texts)]
    rows += [
        *EDGE_CASE_ROWS,
        (
            900,
            f"All rights reserved. {random_sentence(1, 30_000)} Licensed under CC-BY 4.0",
        ),
    ]
    expected = {doc_id: [] for doc_id, _ in EDGE_CASE_ROWS} | {
        doc_id: [t.license] for doc_id, (t, _) in enumerate(licensed_texts)
    }
    expected[900] = ["CC-BY-4.0", "LicenseRef-All-Rights-Reserved"]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result_df)
    )
    assert_rows(
        result_df,
        [
            (doc_id, licenses, [1.0] * len(licenses))
            for doc_id, licenses in expected.items()
        ],
    )


def test_containment_is_exact_and_local_with_inclusive_threshold_and_keeps_ties(spark):
    # Two synthetic licenses of 32 words (30 shingles) that differ only in the last word.
    words = random_sentence("terms", 31).split()
    templates = [
        LicenseTemplate(name, "family", " ".join([*words, name]))
        for name in ("one", "two")
    ]

    def mask_words(*positions):
        return " ".join(
            "x" if i in positions else word for i, word in enumerate([*words, "one"])
        )

    fragmented_text = (
        f"{' '.join(words[:16])} {random_sentence(0, 500)} {' '.join(words[14:])}"
    )
    texts = [
        mask_words(10),
        mask_words(10, 20),
        mask_words(0, 10, 20),
        mask_words(31),
        fragmented_text,
    ]
    with disable_broadcast_joins(spark):
        assert_rows(
            scan_licenses(documents(spark, enumerate(texts)), templates),
            [
                (0, ["one"], [0.9]),
                (1, ["one"], [0.8]),
                (3, ["one", "two"], [29 / 30] * 2),
            ]
            + [(2, [], []), (4, [], [])],
        )


def test_shortest_template_needs_most_bands():
    bands = [bands_needed(shingle_count, 0.8, 1e-3) for shingle_count in range(1, 200)]
    assert max(bands) == bands[0] and (7 / 8) ** bands[0] < 1e-3 < (7 / 8) ** (
        bands[0] - 1
    )


def test_handles_empty_input_and_rejects_templates_under_three_words(spark):
    assert_rows(scan_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("a", "a", "two words")])
