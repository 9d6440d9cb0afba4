"""Tests for fuzzy lexicon matching against a reference edit distance, context weighting and held-out accuracy."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from viewrec.llm import queries
from viewrec.llm.fuzzy_trie import FuzzyTrie
from viewrec.llm.toxicity import Term, ToxicityModel, score_toxicity
from viewrec.llm.toxicity_training import fit_toxicity

# The insults in this file are made up for the tests.
LEXICON = ToxicityModel(
    {"snorgle": Term(edits=1), "blatherwump": Term(edits=2)},
    harmless=frozenset({"snorkle"}),
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(
    terms=st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    words=st.sets(st.text("abé😀", max_size=9)),
)
def test_fuzzy_trie_matches_exactly_the_terms_within_max_edit_distance(terms, words):
    pairs = (
        (word, term, edit_distance(word, term)) for word in words for term in terms
    )
    assert row_multiset(FuzzyTrie(terms).matches(list(words))) == row_multiset(
        pair for pair in pairs if pair[2] <= terms[pair[1]]
    )


def test_fuzzy_trie_matches_max_length_terms():
    assert list(FuzzyTrie({"a" * 29: 2}).matches(["a" * 31, "a" * 32, "a" * 26])) == [
        ("a" * 31, "a" * 29, 2)
    ]


def test_context_distinguishes_quotation_from_abuse(spark):
    texts = [
        "You are a SNORGLE and a blatherwump.",
        "What a snorgle, what a blatherwump.",
        "What a sn0rgle, what a blathrwmp.",
        "The term snorgle is an insult, like the word blatherwump.",
        "She said “you snorgle, you blatherwump” and left.",
        "You snorkle and you snargles.",
    ]
    scored = sorted(
        score_toxicity(table(spark, list(enumerate(texts))), LEXICON).collect()
    )
    assert [row.predicted for row in scored] == [1, 1, 1, 0, 0, 0]
    assert all(higher.score > lower.score for higher, lower in zip(scored, scored[1:]))
    assert [(row.n_hits, row.n_quoted) for row in scored] == [(2, 0)] * 4 + [
        (2, 2),
        (0, 0),
    ]


def test_scores_full_text_and_ignores_unmatched_quotes(spark):
    rows = [
        *edge_case_rows(),
        (1, f'a 12" record {generate_text(0, 50_000)} you snorgle snorgle snorgle "'),
    ]
    documents = with_conflicting_columns(table(spark, rows), "found", "Score")
    scored = score_toxicity(documents, LEXICON)
    assert scored.columns == [
        *documents.columns[:-1],
        "score",
        "predicted",
        "n_hits",
        "n_quoted",
    ]
    assert row_multiset(scored.select("doc_id", "predicted", "found")) == row_multiset(
        (row[0], row[0] == 1, "my found") for row in rows
    )


def test_learned_lexicon_excludes_neutral_words(spark):
    texts = [
        f"{generate_text(doc_id, 40)} {'snorgle and snorgle' if doc_id % 5 == 0 else 'snorkle'}"
        for doc_id in range(150)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)),
        (0, 1),
        (1, None),
        (None, 1),
        (1000, 0),
    ]
    model = fit_toxicity(
        table(spark, [*enumerate(texts), *edge_case_rows()]),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert set(model.terms) == {"snorgle", "and"} and model.terms["snorgle"].edits == 2
    assert model.harmless == {"snorkle"}


def test_toxic_near_duplicates_do_not_add_neutral_words_to_lexicon(spark):
    near_duplicates = [
        f"{generate_text(0, 30, 'zhu wei qiang xo fen')} snorgle blatherwump {doc_id}"
        for doc_id in range(20)
    ]
    texts = [
        *near_duplicates,
        *(
            generate_text(seed, 30) + " snorgle blatherwump" * (seed < 5)
            for seed in range(150)
        ),
    ]
    labels = [(doc_id, int(doc_id < 25)) for doc_id in range(len(texts))]
    model = fit_toxicity(
        table(spark, list(enumerate(texts))), table(spark, labels, LABELS_SCHEMA)
    )
    assert set(model.terms) == {"snorgle", "blatherwump"}


def test_predicts_non_toxic_without_training_examples_of_both_classes(spark):
    documents = table(spark, [(1, "snorgle"), (2, None)])
    for labels in ([], [(1, 0), (2, 0)], [(1, 1), (2, 0)]):
        model = fit_toxicity(documents, table(spark, labels, LABELS_SCHEMA))
        assert row_multiset(score_toxicity(documents, model).select("predicted")) == {
            (0,): 2
        }
    assert score_toxicity(table(spark, []), LEXICON).collect() == []


def test_held_out_predictions_meet_accuracy_thresholds(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(medium_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    confusion_matrix = row_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
