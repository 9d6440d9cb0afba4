"""Decontamination tests: alignment against a reference Smith-Waterman, and detection of injected benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewrec.llm import bloom
from viewrec.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from viewrec.llm.decontamination import flag_contaminated

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "item_id", "similarity", "start_word", "end_word"]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def ragged(sequences):
    return np.concatenate(sequences), np.array(list(map(len, sequences)))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 3), min_size=1, max_size=14)] * 2),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_scores_and_spans_match_reference(pairs):
    for (item, passage), score, start, end in zip(
        pairs, *smith_waterman(*map(ragged, zip(*pairs)))
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_flags_exact_edited_and_partial_matches(spark):
    item = generate_text(1, 40).split()
    long_item = generate_text(2, 500).split()
    reworded = [f"other{i}" if i % 5 == 4 else word for i, word in enumerate(item)]
    gapped = [*item[:10], "well", "then", *item[10:20], *item[22:]]
    texts = {
        1: f"{generate_text(10, 120)} {' '.join(item)} {generate_text(11, 300)}",
        2: "«" + ",\n".join(item).upper() + "»",
        3: " ".join(reworded),
        4: " ".join(gapped),
        5: f"{generate_text(12, 40_000)} {' '.join(long_item[-52:])}",
        6: f"{' '.join(item[:6])} {generate_text(13, 50)}",
        7: " ".join(reversed(item)),
    }
    items = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (8, " ".join(long_item)),
        (10, None),
        (11, ""),
        (None, "one"),
    ]
    rows = [*texts.items(), (1, texts[1]), (None, texts[2]), *edge_case_rows()]
    documents_df = with_conflicting_columns(table(spark, rows), "item_id", "words")
    flagged_df = flag_contaminated(documents_df, table(spark, items, BENCHMARK_SCHEMA))
    assert row_multiset(
        flagged_df.filter("contaminated").select(RESULT_COLUMNS)
    ) == row_multiset(
        [
            *[(1, 7, 1.0, 120, 160)] * 2,
            (2, 7, 1.0, 0, 40),
            (None, 7, 1.0, 0, 40),
            (3, 7, (2 * 32 - 7) / 80, 0, 39),
            (4, 7, (2 * 38 - 4) / 80, 0, 40),
            (5, 8, 1.0, 40_000, 40_052),
        ]
    )
    assert row_multiset(flagged_df.select("doc_id", "text")) == row_multiset(rows)


def test_flags_widespread_leak_but_not_boilerplate_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    boilerplate = "which of the following is true"
    items = [(1, generate_text(1, 30)), (2, f"{boilerplate} {generate_text(2, 30)}")]
    texts = [
        f"{generate_text(doc_id + 10, 20)} {boilerplate if doc_id % 3 else items[0][1]}"
        for doc_id in range(600)
    ]
    flagged_df = flag_contaminated(
        table(spark, list(enumerate([*texts, items[1][1]]))),
        table(spark, items, BENCHMARK_SCHEMA),
    )
    expected = [*((doc_id, 1) for doc_id in range(0, 600, 3)), (600, 2)]
    assert row_multiset(
        flagged_df.filter("contaminated").select("doc_id", "item_id")
    ) == row_multiset(expected)


@pytest.mark.parametrize("verbatim_copies", [0, 1])
def test_flags_reworded_item_regardless_of_frequency(spark, verbatim_copies):
    item = generate_text(1, 40)
    # Simulate a leaked item with every fifth word replaced.
    reworded = " ".join(
        f"other{i}" if i % 5 == 4 else word for i, word in enumerate(item.split())
    )
    texts = [
        f"{generate_text(doc_id + 10, 20)} {reworded}" for doc_id in range(300)
    ] + [item] * verbatim_copies
    flagged_df = flag_contaminated(
        table(spark, list(enumerate(texts))),
        table(spark, [(7, item)], BENCHMARK_SCHEMA),
    )
    actual = row_multiset(flagged_df.filter("contaminated").select(RESULT_COLUMNS))
    expected = [(doc_id, 7, (2 * 32 - 7) / 80, 20, 59) for doc_id in range(300)]
    assert actual.total() == len(texts)
    assert actual == row_multiset(expected + [(300, 7, 1.0, 0, 40)] * verbatim_copies)


def test_flags_nothing_when_either_input_is_empty(spark):
    assert (
        flag_contaminated(
            table(spark, []),
            table(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    flagged_df = flag_contaminated(
        table(spark, [(1, generate_text(1, 20))]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert row_multiset(flagged_df.select("contaminated", *RESULT_COLUMNS)) == {
        (False, 1, None, 0.0, None, None): 1
    }
