"""Deduplicate lines, paragraphs or sentences across a corpus, keeping the first occurrence."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.llm.rows import (
    DOCUMENT_KEY_TYPE,
    document_key,
    nest_columns,
    unnest_columns,
)
from viewrec.llm.texts import chunk_slices
from viewrec.sources.scratch import materialize


def _normalise_text(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@dataclass(frozen=True)
class DedupUnit:
    """A type of text segment to deduplicate, such as a line or sentence.

    A segment under `min_characters` is combined with its neighbours into the shortest runs of that length that
    start or end with it. These fully cover any duplicate run of at least that length, so no fragments remain.
    """

    ends_with: str
    min_characters: int = 1

    def pieces(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield (start, end, normalised text) for each segment or run. Spans include the trailing separator."""
        bounds = [
            0,
            *(separator.end() for separator in re.finditer(self.ends_with, text)),
            len(text),
        ]
        segments = [
            (start, end, normalised)
            for start, end in pairwise(bounds)
            if (normalised := _normalise_text(text[start:end]))
        ]
        for index, segment in enumerate(segments):
            if len(segment[2]) >= self.min_characters:
                yield segment
            else:
                yield from self._runs(segments, index)

    def _runs(
        self, segments: list[tuple[int, int, str]], index: int
    ) -> Iterator[tuple[int, int, str]]:
        start, end, normalised = segments[index]
        last, forward_run = index, normalised
        while len(forward_run) < self.min_characters and last + 1 < len(segments):
            last += 1
            forward_run = f"{forward_run} {segments[last][2]}"
        if len(forward_run) >= self.min_characters:
            yield start, segments[last][1], forward_run
        first, backward_run = index, normalised
        while len(backward_run) < self.min_characters and first > 0:
            first -= 1
            backward_run = f"{segments[first][2]} {backward_run}"
        # A run that needs this segment to reach the minimum length was already yielded as a forward run.
        if len(backward_run) - len(normalised) > self.min_characters:
            yield segments[first][0], end, backward_run


PARAGRAPHS = DedupUnit(r"\n\s*\n")
LINES = DedupUnit(r"\n")
# Splits before a line break, so that removing a line's last sentence does not join two lines.
SENTENCES = DedupUnit(r"[.!?][ \t]+|(?=\n)|\n", 40)

_OCCURRENCES_SCHEMA = f"rank double, document {DOCUMENT_KEY_TYPE}, start int, end int, high bigint, low bigint"
_DIGEST_COLUMNS = ["high", "low"]
_REMOVAL_SCHEMA = "text string, removed array<struct<start: int, end: int>>, removed_chars bigint, longest_removed_words bigint"


def _hash_units(
    text: str, units: Sequence[DedupUnit]
) -> Iterator[tuple[int, int, bytes]]:
    for unit_index, unit in enumerate(units):
        for start, end, segment in unit.pieces(text):
            yield start, end, xxhash.xxh3_128_digest(segment.encode(), unit_index)


def _explode_units(
    documents: DataFrame, units: Sequence[DedupUnit], rank: Column
) -> DataFrame:
    """Return one row per segment, with its position and the two halves of its 128-bit digest."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            texts = enumerate(chunk["text"].fill_null("").to_pylist())
            if segments := [
                (row, *segment)
                for row, text in texts
                for segment in _hash_units(text, units)
            ]:
                rows, starts, ends, digests = zip(*segments)
                high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                parent_rows = chunk.drop_columns("text").take(np.array(rows))
                offsets = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
                names = [*parent_rows.column_names, "start", "end", *_DIGEST_COLUMNS]
                yield pa.record_batch(
                    [*parent_rows.columns, *offsets, pa.array(high), pa.array(low)],
                    names,
                )

    rank_col = F.coalesce(rank.cast("double"), F.lit(float("nan"))).alias("rank")
    return documents.select(
        rank_col, document_key().alias("document"), "text"
    ).mapInArrow(hash_batches, _OCCURRENCES_SCHEMA)


def _longest_removed_run(text: str | None, removed: list[dict[str, int]]) -> int:
    """Return the word count of the longest run of removed spans, ignoring blank or short gaps between them."""
    max_words = run_words = end = 0
    for span in removed:
        if (
            run_words
            and len(_normalise_text(text[end : span["start"]]))
            >= SENTENCES.min_characters
        ):
            run_words = 0
        run_words += len(text[span["start"] : span["end"]].split())
        max_words = max(max_words, run_words)
        end = span["end"]
    return max_words


def _remove_spans(text: str | None, spans: list[dict[str, int]] | None) -> dict:
    """Remove sorted, possibly overlapping spans and return the remaining text with removal statistics."""
    removed: list[dict[str, int]] = []
    for span in spans or ():
        if removed and span["start"] <= removed[-1]["end"]:
            removed[-1]["end"] = max(removed[-1]["end"], span["end"])
        else:
            removed.append(span)
    gaps = zip(
        [0, *(span["end"] for span in removed)],
        [*(span["start"] for span in removed), None],
    )
    return {
        "text": text and "".join(text[start:end] for start, end in gaps),
        "removed": removed,
        "removed_chars": sum(span["end"] - span["start"] for span in removed),
        "longest_removed_words": _longest_removed_run(text, removed),
    }


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        field_types = {"text": pa.string(), "removed": spans.type}
        result_type = pa.struct(
            field_types
            | {"removed_chars": pa.int64(), "longest_removed_words": pa.int64()}
        )
        for rows in chunk_slices(texts):
            yield pa.array(
                list(
                    map(_remove_spans, texts[rows].to_pylist(), spans[rows].to_pylist())
                ),
                result_type,
            )


def remove_repeated_units(
    documents: DataFrame,
    units: Sequence[DedupUnit] = (LINES, SENTENCES),
    rank: Column | None = None,
) -> DataFrame:
    """Remove segments from each `text` that occurred earlier in the corpus or in the same text.

    Segments are compared after NFKC normalisation, case folding and collapsing whitespace. The default compares
    both lines and sentences, because a passage pasted into the middle of a line changes that line's digest.
    Every non-blank line is compared. Short sentences are compared in runs, which may cross line breaks.
    Occurrences are ordered by ascending numeric `rank`, then `doc_id` (nulls last in both), then offset.

    All rows are retained and gain `removed` (spans as end-exclusive character offsets into the original text),
    `removed_chars` and `longest_removed_words`. The latter distinguishes copied passages from boilerplate by
    summing the words of consecutive removed spans separated by at most a short sentence's length of text.
    Null and empty texts are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    occurrences = materialize(
        _explode_units(documents, units, F.lit(0) if rank is None else rank)
    )
    # Counting needs only the digests, so count first and rank just the duplicated segments.
    duplicate_digests = materialize(
        occurrences.groupBy(_DIGEST_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .select(_DIGEST_COLUMNS)
    )
    duplicates = materialize(occurrences.join(duplicate_digests, _DIGEST_COLUMNS))
    sort_key = F.struct("rank", "document", "start")
    first_occurrences = materialize(
        duplicates.groupBy(_DIGEST_COLUMNS).agg(F.min(sort_key).alias("earliest"))
    )
    later_occurrences = duplicates.join(first_occurrences, _DIGEST_COLUMNS).filter(
        sort_key != F.col("earliest")
    )
    spans = later_occurrences.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    with_spans = nest_columns(documents, document=document_key()).join(
        materialize(spans), "document", "left"
    )
    removal_result = F.arrow_udf(
        _remove_spans_in_batches, _REMOVAL_SCHEMA
    ).asNondeterministic()(
        F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
    )
    cleaned = with_spans.select("row", removal_result.alias("cut")).select(
        "row", "cut.*"
    )
    cleaned = cleaned.withColumn("text", F.coalesce("text", "row.text"))
    return unnest_columns(
        cleaned, "text", "removed", "removed_chars", "longest_removed_words"
    )
