"""Line, sentence and paragraph deduplication tests against hand-computed cases and a sequential reference."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewrec.llm.line_dedup import LINES, PARAGRAPHS, remove_repeated_units

FOOTER = "All rights kept by the house of nobody"
PASSAGE = "This long sentence was pasted into the middle of a line. "


def run_line_dedup(documents_df, **options):
    result = remove_repeated_units(documents_df, **options).collect()
    return {row.doc_id: (row.text, list(map(tuple, row.removed))) for row in result}


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    unnormalised_footer = "  ＡLL  rights kept by the HOUSE of nobody"
    texts = {
        3: f"😀 Yes.\n{unnormalised_footer}\n{FOOTER}\nYes.",
        1: f"Yes.\n{FOOTER}\nYes.\n{FOOTER}",
        4: f"First. {PASSAGE}Own words.",
        5: f"Second! {PASSAGE.strip()}\nNext line",
    }
    assert run_line_dedup(table(spark, list(texts.items()))) == {
        1: (f"Yes.\n{FOOTER}\n", [(44, 87)]),
        3: ("😀 Yes.\n", [(7, 92)]),
        4: (texts[4], []),
        5: ("Second! \nNext line", [(8, 64)]),
    }


def test_removes_short_sentences_only_within_duplicate_passage(spark):
    other_passage = PASSAGE.replace("long", "second")
    texts = [
        f"One. {PASSAGE}Yes. No. {other_passage}",
        f"Two. {PASSAGE}Yes. No. {other_passage}End.",
        f"{PASSAGE}No. Yes. {other_passage}",
    ]
    actual = run_line_dedup(table(spark, list(enumerate(texts))))
    assert [actual[doc_id][0] for doc_id in range(3)] == [
        texts[0],
        "Two. End.",
        "No. Yes. ",
    ]


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    texts = ["Home\n\nx\nFirst", "Second\nHOME\n\nThird\nx"]
    actual = run_line_dedup(table(spark, list(enumerate(texts))))
    assert actual == {0: (texts[0], []), 1: ("Second\n\nThird\n", [(7, 12), (19, 20)])}


def test_removes_duplicate_passage_of_short_sentences_regardless_of_line_breaks(spark):
    short_sentences = [f"{generate_text(seed, 2)}." for seed in range(20)]
    single_line = " ".join(short_sentences)
    multiline = "\n".join(short_sentences)
    texts = [
        f"One. {single_line} Two.",
        f"Three. {single_line} Four.",
        f"Five. {multiline} Six.",
    ]
    texts += [f"{PASSAGE}Yes. No. Seven.", f"Eight. {PASSAGE}Yes.\nNo. Nine."]
    actual = run_line_dedup(table(spark, list(enumerate(texts))))
    expected = [texts[0], "Three. Four.", "Five. Six.", texts[3], "Eight. Nine."]
    assert [actual[doc_id][0] for doc_id in range(5)] == expected


def test_longest_removed_span_bridges_only_short_and_blank_units(spark):
    first_line = generate_text(1, 15)
    last_line = generate_text(2, 14)
    middle_lines = [generate_text(3, 12), "Own words", "", generate_text(4, 12)]
    rows = [
        (doc_id, f"{first_line}\n{line}\n{last_line}")
        for doc_id, line in enumerate(middle_lines)
    ]
    result_df = remove_repeated_units(table(spark, rows)).select(
        "doc_id", "text", "longest_removed_words"
    )
    assert row_multiset(result_df) == row_multiset(
        [
            (*rows[0], 0),
            (1, "Own words\n", 29),
            (2, "\n", 29),
            (3, f"{middle_lines[3]}\n", 15),
        ]
    )


def test_deduplicates_paragraphs_by_rank_before_doc_id(spark):
    rows = [
        (1, f"{FOOTER}\nand more\n\nend", None),
        (2, f"{FOOTER} and more", 5.0),
        (3, f"{FOOTER}\nand less", 1.0),
    ]
    actual = run_line_dedup(
        table(spark, rows, "doc_id bigint, text string, age double"),
        units=[PARAGRAPHS],
        rank=F.col("age"),
    )
    assert [actual[doc_id][0] for doc_id in (1, 2, 3)] == [
        "end",
        rows[1][1],
        rows[2][1],
    ]


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(0)
    lines = [f"{generate_text(seed, 1 + seed % 8)}\n" for seed in range(300)]
    rows = [
        (doc_id, "".join([*rng.choices(lines, k=5), f"{FOOTER}\n"]))
        for doc_id in range(200)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line in seen else line
            seen.add(line)
    assert {
        doc_id: text
        for doc_id, (text, _) in run_line_dedup(
            table(spark, rows), units=[LINES]
        ).items()
    } == expected


def test_preserves_extra_columns_and_edge_case_rows_except_duplicate_word(spark):
    documents_df = with_conflicting_columns(
        table(spark, edge_case_rows()), "spans", "rank", "cut"
    )
    result_df = remove_repeated_units(documents_df)
    expected_df = documents_df.withColumn(
        "text", F.when(F.col("text") == "one", "").otherwise(F.col("text"))
    )
    assert row_multiset(
        row[: len(documents_df.columns)] for row in result_df.collect()
    ) == row_multiset(expected_df)
    changed_df = result_df.filter("removed_chars > 0 OR size(removed) > 0")
    assert row_multiset(changed_df.select("doc_id", "removed_chars")) == {(1005, 3): 1}
    assert remove_repeated_units(table(spark, [])).collect() == []
