"""Tests for fuzzy matching against a reference edit distance and scoring of synthetic insults."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakerefine.llm.fuzzy_lexicon import FuzzyMatcher, allowed_edits
from lakerefine.llm.lexicon_learning import learn_lexicon
from lakerefine.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from lakerefine.sources.literal import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, collect_tuples

LEXICON = Lexicon.of(
    {"nitwit": 0.9, "blockhead": 0.9, "dunder*": 0.9}, frozenset({"blackhead"})
)


def reference_edit_distance(word, term):
    if term.endswith("*"):
        return min(
            reference_edit_distance(word[:end], term[:-1])
            for end in range(len(word) + 1)
        )
    row = range(len(term) + 1)
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word_char != term_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.from_regex(r"[ab]{2,11}\*?", fullmatch=True), max_size=5, unique=True),
    st.lists(st.text("aabbc", min_size=1, max_size=14), max_size=40),
)
def test_matcher_finds_nearest_term_within_allowed_edits(terms, words):
    words += [term.replace("*", "c")[1:] for term in terms]
    matches = FuzzyMatcher.of(terms).find([f" {word.upper()}." for word in words])
    expected = []
    for row, word in enumerate(words):
        distances = [
            (reference_edit_distance(word, term), index)
            for index, term in enumerate(terms)
        ]
        if candidates := [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]:
            expected.append((row, *min(candidates)))
    assert list(zip(matches.texts, matches.edits, matches.terms)) == expected


def test_stems_allow_same_edit_distance_as_words_of_equal_length():
    # The misspellings are synthetic.
    expected = {
        "dundrheads": 1,
        "dunnderhead": 1,
        "tunderheads": 1,
        "blokhedishness": 2,
        "twits": 0,
    }
    words = [*expected, "dndrheads", "blokhdishness", "twats", "nmskulery"]
    matcher = FuzzyMatcher.of(["dunder*", "blockhead*", "twit*", "numskull*"])
    matches = matcher.find([f" {word} " for word in words])
    assert {
        words[row]: edits for row, edits in zip(matches.texts, matches.edits)
    } == expected


def test_flags_insult_spelling_variants_but_not_quotations(spark):
    toxic = [
        "You NITWIT!",
        "what a nittwit",
        "you n1tw1t",
        "you blokhed",
        "Dunderheads, all.",
    ]
    toxic += [
        '"Fine," he said. You nitwit. "Go."',
        f"{random_sentence(1, 20_000)} nitwit",
    ]
    clean = ['The word "nitwit" is old.', "She called him a nitwit."]
    clean += [
        "> you nitwit\nPlease stop.",
        "Il a dit « nitwit ».",
        "A blackhead.",
        "Thunder.",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(toxic + clean)), LEXICON)
    assert_rows(
        scored_df.select("text", "predicted"),
        [(t, int(t in toxic)) for t in toxic + clean],
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("N!TWIT!!", [("N!TWIT", "nitwit", 1)]),
        (
            "**n**wit** or bl*ckhe@d",
            [("n**wit", "nitwit", 2), ("bl*ckhe@d", "blockhead", 2)],
        ),
        ("$ap, d*nderheads", [("$ap", "sap", 1), ("d*nderheads", "dunder*", 1)]),
        ("s*p nitwit", [("s*p", "sap", 1), ("nitwit", "nitwit", 0)]),
        ("@nitwit hey!sap", [("nitwit", "nitwit", 0), ("sap", "sap", 0)]),
        ("n***wit n*twat ****** sa* *ap $ @ ! me@example.org", []),
    ],
)
def test_mask_characters_match_letters_without_hiding_unmasked_matches(text, expected):
    terms, text = ["nitwit", "blockhead", "dunder*", "sap"], f" {text} "
    result = FuzzyMatcher.of(terms).find([" é*😀 ", text])
    matches = zip(result.starts, result.stops, result.terms, result.edits)
    assert [
        (text[start:stop], terms[term], edits) for start, stop, term, edits in matches
    ] == expected


def test_flags_masked_insults_but_not_quotations_or_numbers(spark):
    texts = [
        (1, "you n*tw*t"),
        (0, 'He wrote "n*tw*t".'),
        (0, "5*7 = 35"),
        (0, "It is $07."),
    ]
    scored_df = score_toxicity(
        documents(spark, texts), Lexicon.of({"nitwit": 0.9, "sot": 0.9})
    )
    assert_rows(scored_df.select("predicted", "text"), texts)


def test_edge_case_rows_pass_filter_unchanged_with_single_udf_evaluation(spark):
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "nitwit")]))
    scored_df = score_toxicity(docs, LEXICON)
    assert sum(
        0 < score < 0.3 for (score,) in collect_tuples(scored_df.select("score"))
    ) == len(EDGE_CASE_ROWS)
    assert_columns_preserved(scored_df, ["score"])
    filtered_df = drop_toxic(docs, LEXICON)
    assert_rows(filtered_df, collect_tuples(docs)[:-1])
    assert physical_plan(drop_toxic(docs, LEXICON)).count("ArrowEvalPython") == 1
    assert_rows(drop_toxic(documents(spark, []), LEXICON), [])


def test_learn_lexicon_finds_words_and_stems_but_ignores_duplicated_text(spark):
    rng = random.Random(0)
    insults = [
        "zorkly",
        "quuxish",
        *(f"vrump{suffix}" for suffix in ("a", "et", "ish", "o", "us")),
    ]
    toxic = [
        f"{random_sentence(n, 20)} {' '.join(rng.sample(insults, 2))}"
        for n in range(80)
    ]
    toxic += [f"{random_sentence('copied', 20)} zorkly {n}" for n in range(10)]
    clean = [f"{random_sentence(-n, 20)} corkly" for n in range(100)]
    labels = [(n, int(n < len(toxic))) for n in range(190)] + [
        (1001, 0),
        (1002, None),
        (None, 1),
    ]
    docs = documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS])
    lexicon = learn_lexicon(
        docs, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    assert {term.text[:4] for term in lexicon.terms} == {"zork", "quux", "vrum"}

    holdout = [
        (1, "vrumpy and vrumpling"),
        (1, "quuxxish, qu0xish"),
        (0, "corkly corkly"),
        (0, None),
    ]
    assert (
        score_toxicity(documents(spark, holdout), lexicon)
        .filter("predicted != doc_id")
        .isEmpty()
    )


def test_lexicon_learned_without_toxic_examples_flags_nothing(spark):
    docs = documents(spark, [(1, "some text")])
    lexicon = learn_lexicon(
        docs, create_local_df(spark, [(1, 0)], "doc_id long, toxic int")
    )
    assert_rows(score_toxicity(docs, lexicon).select("predicted"), [(0,)])
    with pytest.raises(ValueError, match="weight"):
        Lexicon.of({"word": 1.0})
