"""Tests for tokenization, range-coded token files and cached token counts, using the tokenizer libraries as reference."""

import os
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewrec.llm import token_counts, token_files, tokenizing
from viewrec.llm.range_coder import (
    LANE_LENGTH,
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from viewrec.llm.token_counts import read_cached_counts, count_tokens
from viewrec.llm.token_files import read_token_files, write_token_files
from viewrec.llm.tokenizing import TextEncoder, TokenizerFile

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  　.,'!<́",
    "  ",
    "a",
    "Word",
    "'s",
    "é",
    "Σ",
    "7",
    "<|endoftext|>",
]


def library(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name == PIECES:
        tokenizer = SentencePieceProcessor(model_file=path)
        return lambda text: tokenizer.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(TokenizerFile.load(name))
    reference_encode = library(name)

    @settings(max_examples=400, deadline=None)
    @example(["ends in\n\n", "word"])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    assert_matches_reference()
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == list(
        map(reference_encode, EDGE_CASE_TEXTS)
    )


def test_bpe_merges_do_not_cross_word_boundaries():
    tokenizer = Tokenizer(
        models.BPE({"a": 0, "Ġ": 1, "aĠ": 2, "Ġa": 3}, [("a", "Ġ"), ("Ġ", "a")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert encode_texts(
        TextEncoder(TokenizerFile("tokenizers", tokenizer.to_str().encode())), [" a aa"]
    ) == [[3, 3, 0]]


def test_encoding_is_correct_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder(TokenizerFile.load(BYTE_LEVEL))
    reference_encode = library(BYTE_LEVEL)
    for seed in range(6):
        assert encode_texts(encoder, [generate_text(seed, 700)]) == [
            reference_encode(generate_text(seed, 700))
        ]


@pytest.mark.parametrize("count", [0, 1, 2, LANE_LENGTH, LANE_LENGTH + 1, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, MAX_VOCABULARY])
def test_block_encoding_round_trips(count, vocabulary):
    rng = np.random.default_rng(count)
    skewed_ids = np.minimum(rng.zipf(1.2, count) - 1, vocabulary - 1)
    for ids in (
        rng.integers(vocabulary, size=count),
        skewed_ids,
        np.full(count, vocabulary - 1),
    ):
        assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_000
    first, second = rng.integers(64, size=(2, count // 2))

    def bits_per_id(*columns):
        ids = np.column_stack(columns).ravel()
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    assert bits_per_id(first) < 6.5
    assert bits_per_id(first, first + 64) < 4.2 < 7 < bits_per_id(first, second + 64)
    assert bits_per_id(first, second + 64, (first + second) % 64 + 128) < 6.2


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(3000) % 97, 100)
    # The block is corrupted on purpose.
    for corrupt_block in (
        block[:-4],
        block[:10],
        b"",
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([100]), 100)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, output):
    rows = [*edge_case_rows(), *((-i, generate_text(i, 80)) for i in range(200))]
    reference_encode = library(BYTE_LEVEL)
    documents = with_conflicting_columns(table(spark, rows), "origin", "start", "file")
    write_token_files(
        documents, output, TokenizerFile.load(BYTE_LEVEL), end_id=7, block_tokens=2000
    )
    written = sorted(
        read_token_files(spark, output).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, struct.unpack(f"<{row.n_tokens}I", row.ids)) for row in written
    ]
    assert row_multiset(actual) == row_multiset(
        (doc_id, (*reference_encode(text), 7)) for doc_id, text in rows
    )
    assert [row.doc_id for row in written] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in written] == [
        0,
        *accumulate(row.n_tokens for row in written[:-1]),
    ]

    max(Path(output, "blocks").glob("part-*")).unlink()
    with pytest.raises(CorruptBlockError, match="manifest"):
        read_token_files(spark, output)


@pytest.mark.parametrize(
    ("count", "text"),
    [(400, generate_text(0, 200)), (2000, None)],
    ids=["long", "empty"],
)
def test_token_file_count_scales_with_byte_size_and_row_count(
    spark, output, monkeypatch, count, text
):
    parallelism = spark.sparkContext.defaultParallelism
    total_bytes = count * max(len(text or ""), 256)
    monkeypatch.setattr(token_files, "BYTES_PER_FILE", total_bytes // (parallelism + 3))
    write_token_files(
        table(spark, list(enumerate([text] * count))),
        output,
        TokenizerFile.load(PIECES),
    )
    assert len(list(Path(output, "blocks").glob("part-*"))) > parallelism
    written = read_token_files(spark, output).collect()
    assert len(written) == count and all(
        row.start == row.doc_id * row.n_tokens for row in written
    )


def test_empty_input_produces_empty_token_files(spark, output):
    write_token_files(table(spark, []), output, TokenizerFile.load(BYTE_LEVEL))
    assert read_token_files(spark, output).collect() == []


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_token_counts_match_reference_tokenizer(spark, output, name):
    rows = [*edge_case_rows(), (1, "a  b\n"), (2, "a b")]
    reference_encode = library(name)
    documents = with_conflicting_columns(table(spark, rows), "digest", "n_tokens")
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text)), False)
        for doc_id, text in rows
    ]
    assert row_multiset(
        count_tokens(documents, TokenizerFile.load(name), output)
    ) == row_multiset(expected)


def test_only_distinct_cache_misses_are_encoded_and_cached_per_tokenizer(
    spark, output, monkeypatch
):
    word_tokenizer = TokenizerFile.load(WORD_LEVEL)
    original_encode = token_counts._encode
    encoded_texts = []

    def encode_spy(texts, tokenizer):
        encoded_texts.append(sorted(row.text for row in texts.collect()))
        return original_encode(texts, tokenizer)

    def get_cache_hit_ids(texts, tokenizer=word_tokenizer):
        counts = count_tokens(table(spark, list(enumerate(texts))), tokenizer, output)
        return sorted(row.doc_id for row in counts.collect() if row.was_cached)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    assert get_cache_hit_ids([]) == []
    assert get_cache_hit_ids(["a b", "a b", " a\n\nb", "c"]) == []
    assert get_cache_hit_ids(["d", "a\tb", "c"]) == [1, 2]
    assert get_cache_hit_ids(["c"], TokenizerFile.load(BYTE_LEVEL)) == []
    assert encoded_texts == [[], ["a b", "c"], ["d"], ["c"]]
    assert read_cached_counts(spark, output, word_tokenizer).count() == 3
