"""Compression-based language identification: a text compresses best with its own language's dictionary."""

from collections.abc import Callable, Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector
from viewrec.llm.rows import nest_columns, unnest_columns
from viewrec.llm.texts import split_words, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 500
SAMPLE_TEXTS = 1000
DICTIONARY_BYTES = 64 << 10
MIN_MARGIN = 0.01

# Compress in segments; otherwise a long text soon matches against itself instead of the dictionary.
_SEGMENT_BYTES = 4096
_FRAME_BYTES = 9


def _join_words(words: Iterable[bytes]) -> bytes:
    """Join and pad words with single spaces, dropping consecutive duplicates since they add no signal."""
    return b" %b " % b" ".join(map(itemgetter(0), groupby(words)))


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(set(words)) for words in split_words(texts)], pa.list_(pa.binary())
    )


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a raw-content zstd dictionary per `lang` from a hash-based sample of up to `sample_texts` distinct texts.

    Each dictionary holds the words with the highest document frequency. Running text would be less accurate,
    since a quoted foreign passage would bias every document containing it toward the wrong language. Rows with
    a null language or no letters are ignored. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    if labelled_df.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learnt")
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    texts = labelled_df.filter(is_valid).select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    # Take the minimum hash in each of a fixed number of buckets to sample distinct texts without a sort.
    min_hashes = texts.groupBy("lang", F.pmod("draw", F.lit(sample_texts))).agg(
        F.min("draw").alias("draw")
    )
    sampled = texts.join(
        F.broadcast(min_hashes.select("lang", "draw")), ["lang", "draw"]
    ).distinct()
    word = F.explode(
        make_text_udf("array<binary>", lambda: _distinct_words)("text")
    ).alias("word")
    counts = (
        sampled.select("lang", word)
        .filter(F.length("word") < dictionary_bytes)
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.length("word"), "word"
    )
    ranked = counts.withColumn(
        "filled", F.sum(F.length("word") + 1).over(frequency_window)
    )
    top_words = (
        ranked.filter(F.col("filled") <= dictionary_bytes)
        .select("lang", "filled", "word")
        .collect()
    )
    # Put the most frequent words last, where a match costs the fewest bits.
    by_language = groupby(sorted(top_words, reverse=True), itemgetter("lang"))
    return {
        language: _join_words(row.word for row in rows)
        for language, rows in by_language
    }


def _make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a text's compressed size using `content` as the dictionary.

    Setting a target length disables entropy coding of literals in the fast strategy. With it enabled, a short
    match can cost more than the literals it replaces, which would penalise the correct dictionary.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=1,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda text: sum(
        len(compress(text[start : start + _SEGMENT_BYTES])) - _FRAME_BYTES
        for start in range(0, len(text), _SEGMENT_BYTES)
    )


def _make_classifier(dictionaries: dict[str, bytes]) -> Callable[[pa.Array], pa.Array]:
    languages = sorted(dictionaries)
    # With fewer than two languages, use an empty dictionary as the baseline.
    contents = [dictionaries[language] for language in languages] + [b""] * (
        2 - len(languages)
    )
    size_fns = [_make_compressed_size_fn(content) for content in contents]

    def classify(texts: pa.Array) -> pa.Array:
        normalised = list(map(_join_words, split_words(texts)))
        sizes = np.array([list(map(size_fn, normalised)) for size_fn in size_fns])
        smallest, second_smallest = np.sort(sizes, axis=0)[:2]
        predictions = (
            np.array(languages)[sizes[: len(languages)].argmin(axis=0)]
            if languages
            else UNDETERMINED
        )
        has_letters = to_vector(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        columns = [
            np.where(has_letters, predictions, UNDETERMINED).tolist(),
            has_letters * (1 - smallest / second_smallest),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return classify


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to every row, using only its full `text` and without a shuffle.

    `lang_pred` is the language with the smallest compressed size, with ties broken alphabetically.
    `score` is the relative size reduction over the second-best language; rows scoring below `min_margin` are
    rejected. The result is `und` with score 0 if the text is null or has no letters, or `dictionaries` is empty.
    """
    classify_udf = make_text_udf(
        "lang_pred string, score double", lambda: _make_classifier(dictionaries)
    )
    classified = nest_columns(documents, decision=classify_udf("text")).select(
        "row", "decision.*"
    )
    is_rejected = (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    return unnest_columns(
        classified.withColumn("rejected", is_rejected), "lang_pred", "score", "rejected"
    )
