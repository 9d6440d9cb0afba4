"""Language identification tests on synthetic languages and held-out documents."""

import pytest

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from viewrec.llm import queries
from viewrec.llm.language import fit_dictionaries, identify_languages

SYLLABLES = {
    "ka": "ka lo mi ne su",
    "zh": "zhu wei qiang xo fen",
    "ru": "до ре ми фа соль",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (language, generate_text(seed, 60, syllables))
        for language, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return [*rows, *rows[:1] * 50, (None, "unlabelled"), ("xx", None), ("xx", "123")]


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, labelled):
    first, second = (
        fit_dictionaries(
            table(spark, labelled, LABELLED_SCHEMA, num_partitions), 10, 500
        )
        for num_partitions in (1, 5)
    )
    assert first == second and set(first) == set(SYLLABLES)
    assert all(400 < len(dictionary) <= 501 for dictionary in first.values())


def test_predicts_language_with_shortest_encoding_and_rejects_low_margin(
    spark, labelled
):
    texts = [
        generate_text(100, 12, SYLLABLES["zh"]),
        generate_text(101, 12, SYLLABLES["ru"]).upper().replace(" ", "!! "),
        f"{generate_text(102, 3000, SYLLABLES['zh'])} {generate_text(103, 30_000, SYLLABLES['ka'])}",
        "bcd",
        "12 + 3",
        "",
        None,
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*enumerate(texts), *edge_case_rows()]), "decision", "score"
    )
    predictions = identify_languages(
        documents_df, fit_dictionaries(table(spark, labelled, LABELLED_SCHEMA))
    ).collect()
    predictions_by_id = {
        row.doc_id: (row.lang_pred, row.rejected) for row in predictions
    }
    expected = [
        ("zh", False),
        ("ru", False),
        ("ka", False),
        ("ka", True),
        *[("und", True)] * 3,
    ]
    assert [predictions_by_id[doc_id] for doc_id in range(7)] == expected
    assert len(predictions) == documents_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_handles_one_or_zero_training_languages(spark):
    documents_df = table(spark, [(1, generate_text(1, 50))])
    for training_rows, expected in ([("ka", generate_text(2, 900))], ("ka", False)), (
        [],
        ("und", True),
    ):
        predictions_df = identify_languages(
            documents_df, fit_dictionaries(table(spark, training_rows, LABELLED_SCHEMA))
        )
        assert row_multiset(predictions_df.select("lang_pred", "rejected")) == {
            expected: 1
        }
    assert identify_languages(table(spark, []), {}).collect() == []


def test_accuracy_and_rejection_rate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    held_out = queries.language_id(spark, medium_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        > 0.98 * len(held_out)
        > 300
    )
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)
