"""End-to-end tests for the pipeline and standard queries on sample data, edge cases and empty tables."""

import re
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import row_multiset, edge_case_rows, read_sample_rows, table
from tests.llm.test_near_duplicates import reference_simhash_groups
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, library
from viewrec.llm import queries
from viewrec.llm.token_files import read_token_files
from viewrec.sources import Store


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def test_each_stage_processes_previous_stage_output(spark, medium_dir, output):
    result = corpus_pipeline.run(spark, medium_dir, output).collect()
    store = Store(spark, output)
    identified, deduplicated, decontaminated, mixed = (
        store.read(name).collect() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    documents = {
        tuple(row.values()) for row in read_sample_rows(medium_dir, "documents")
    }
    assert (
        set(row_multiset(mixed))
        < set(row_multiset(decontaminated))
        < set(row_multiset(deduplicated))
        < set(row_multiset(identified))
        < documents
    )
    assert len(identified) > 0.98 * len(documents)
    representative_ids = {
        group for *_, group in reference_simhash_groups([row[:2] for row in identified])
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(representative_ids)

    benchmark_texts = [
        normalise_text(item["text"])
        for item in read_sample_rows(medium_dir, "benchmark")
    ]
    assert row_multiset(decontaminated) == row_multiset(
        row
        for row in deduplicated
        if not any(map(normalise_text(row.text).count, benchmark_texts))
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)

    encode = library(BYTE_LEVEL)
    token_ids_by_doc = {row.doc_id: [*encode(row.text), 0] for row in decontaminated}
    checksums = {
        doc_id: zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    expected = [(row.doc_id, checksums[row.doc_id]) for row in mixed]
    assert row_multiset((row.doc_id, row.ids_crc32) for row in result) == row_multiset(
        expected
    )
    assert read_token_files(spark, store.state["tokens"]).count() == len(mixed)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch, rows
):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 1004, "xx"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(0),
    }
    conflicting_columns = {
        name: F.lit(True) for name in ("rejected", "contaminated", "copies")
    }
    table(spark, rows).withColumns(
        metadata_columns | conflicting_columns
    ).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, None)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def raise_storage_error(*args):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(corpus_pipeline, "mix_sources", raise_storage_error)
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(corpus_pipeline, "with_languages", raise_storage_error)
    assert corpus_pipeline.run(spark, str(tmp_path), output).isEmpty() == (not rows)
    assert set(
        row_multiset(
            Store(spark, output).read("source_mix").select(*conflicting_columns)
        )
    ) <= {(True, True, True)}
    with pytest.raises(ValueError, match="made from"):
        corpus_pipeline.run(spark, "elsewhere", output)


def test_standard_queries_return_expected_row_per_document(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_simhash_groups(rows)
    ]
    assert row_multiset(queries.simhash_duplicates(spark, small_dir)) == row_multiset(
        expected
    )

    encode = library(WORD_LEVEL)
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows]
    assert row_multiset(queries.token_counts(spark, small_dir)) == row_multiset(
        (*row, row[2] > 2048) for row in counts
    )

    digests = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert row_multiset(
        queries.shuffled_shards(spark, small_dir).drop("shard", "slot")
    ) == row_multiset(digests)

    mix = queries.source_mix(spark, small_dir).collect()
    assert len(mix) == len(rows) and all(
        row.taken in (0, row.size, 2 * row.size) for row in mix
    )
    held_out_flags = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id, _ in rows
    ]
    assert row_multiset(
        queries.language_id(spark, small_dir).select("doc_id", "held_out")
    ) == row_multiset(held_out_flags)
