"""Detect verbatim, edited or loosely paraphrased benchmark items in training documents.

The items' word n-grams act as seeds. Joining on them produces candidate passage-item pairs, which are
then scored with Smith-Waterman alignment. Case, punctuation and whitespace are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import (
    from_ragged,
    offsets,
    pack_ragged,
    run_starts,
    to_vector,
    unpack_ragged,
)
from viewrec.llm.alignment import MATCH, Ragged, smith_waterman
from viewrec.llm.bloom import BloomFilter
from viewrec.llm.rows import (
    DOCUMENT_KEY_TYPE,
    document_key,
    nest_columns,
    unnest_columns,
)
from viewrec.llm.texts import chunk_slices, split_words
from viewrec.sources.scratch import materialize

# Long items are split into sections with 50% overlap, and documents into passages with a margin on both
# sides. This bounds the alignment cost per pair regardless of text length.
SECTION_WORDS = 64
PASSAGE_WORDS = 128
MARGIN_WORDS = 2 * SECTION_WORDS

_PAIRS_PER_BATCH = 128


@dataclass(frozen=True)
class MatchConfig:
    """Seed length and alignment thresholds for contamination matching.

    Every n-gram of `seed_words` words in an item is a seed, however frequent: frequency cannot distinguish
    boilerplate from the only unchanged fragment of a widely duplicated paraphrase. Only alignment can.

    An alignment is a match if it reaches `min_similarity` of the item's (or section's) maximum score, or the
    score of `sure_words` matching words. It must also reach the score of `min_words` matching words, or match
    a shorter item in full.
    """

    seed_words: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def _hash_words(texts: pa.Array) -> Ragged:
    words = list(split_words(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    return hashes.view(np.int64), np.fromiter(map(len, words), np.int64)


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` words."""
    ngrams = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.int64)
    for offset in range(ngram_size):
        ngrams = (
            ngrams * 0x2545F4914F6CDD1D + word_hashes[offset : offset + len(ngrams)]
        )
    return ngrams


def _split_benchmark_sections(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Split items into sections with `item_id`, `words`, `grams` and a content hash as the `section` key."""

    def split_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = SECTION_WORDS // 2
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            words, lengths = _hash_words(chunk["text"])
            indexed_sections = [
                (row, item[start : start + SECTION_WORDS])
                for row, item in enumerate(np.split(words, np.cumsum(lengths)[:-1]))
                for start in range(0, max(1, len(item) - stride), stride)
                if len(item) >= ngram_size
            ]
            if indexed_sections:
                rows, sections = zip(*indexed_sections)
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(np.array(rows)),
                        "words": [section.tobytes() for section in sections],
                        "grams": [
                            _hash_ngrams(section, ngram_size) for section in sections
                        ],
                    }
                )

    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    sections = items.mapInArrow(
        split_sections, "item_id bigint, words binary, grams array<bigint>"
    )
    return sections.withColumn("section", F.xxhash64("words"))


class _NgramHits:
    """N-grams that pass a Bloom filter, with their text index (`rows`) and word offset in that text (`places`)."""

    def __init__(self, texts: pa.Array, seed_filter: BloomFilter, ngram_size: int):
        self.words, lengths = _hash_words(texts)
        self.bounds, ngrams = offsets(lengths), _hash_ngrams(self.words, ngram_size)
        positions = seed_filter.passing(ngrams)
        rows = np.searchsorted(self.bounds, positions, side="right") - 1
        in_bounds = positions + ngram_size <= self.bounds[rows + 1]
        self.rows = rows[in_bounds]
        self.grams = ngrams[positions[in_bounds]]
        self.places = positions[in_bounds] - self.bounds[self.rows]


def _find_candidate_passages(
    documents: DataFrame, seed_filter: BloomFilter, ngram_size: int
) -> DataFrame:
    """Return passages that may contain a seed: `document`, `number`, `first_word`, `words` and candidate `grams`."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            hits = _NgramHits(chunk["text"], seed_filter, ngram_size)
            if not len(hits.rows):
                continue
            hit_offsets = run_starts(hits.rows << 32 | hits.places // PASSAGE_WORDS)
            rows, passage_indices = (
                hits.rows[hit_offsets],
                hits.places[hit_offsets] // PASSAGE_WORDS,
            )
            core_starts = hits.bounds[rows] + passage_indices * PASSAGE_WORDS
            starts = np.maximum(core_starts - MARGIN_WORDS, hits.bounds[rows])
            ends = np.minimum(
                core_starts + PASSAGE_WORDS + MARGIN_WORDS, hits.bounds[rows + 1]
            )
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(rows),
                    "number": passage_indices,
                    "first_word": starts - hits.bounds[rows],
                    "words": pack_ragged(
                        np.concatenate(
                            [hits.words[start:end] for start, end in zip(starts, ends)]
                        ),
                        ends - starts,
                    ),
                    "grams": from_ragged(
                        hits.grams, np.diff(hit_offsets, append=len(hits.rows))
                    ),
                }
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, number bigint, first_word bigint, words binary, grams array<bigint>"
    return documents.select(document_key().alias("document"), "text").mapInArrow(
        extract_passages, schema
    )


def _filter_aligned_pairs(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    """Align passage-section pairs and keep those that meet the match thresholds."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[start : start + _PAIRS_PER_BATCH]
                for start in range(0, len(batch), _PAIRS_PER_BATCH)
            ):
                _, lengths = sections = unpack_ragged(chunk["section_words"], np.int64)
                score, start, end = smith_waterman(
                    sections, unpack_ragged(chunk["words"], np.int64)
                )
                required_words = np.clip(
                    config.min_similarity * lengths, config.min_words, config.sure_words
                )
                first_word = to_vector(chunk["first_word"])
                yield pa.record_batch(
                    {
                        "document": chunk["document"],
                        "item_id": chunk["item_id"],
                        "similarity": score / (MATCH * lengths),
                        "start_word": first_word + start,
                        "end_word": first_word + end,
                    }
                ).filter(score >= MATCH * np.minimum(required_words, lengths))

    schema = f"document {DOCUMENT_KEY_TYPE}, item_id bigint, similarity double, start_word bigint, end_word bigint"
    return pairs.select(
        "document", "item_id", "first_word", "words", "section_words"
    ).mapInArrow(align_pairs, schema)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated` to every row, plus its best match's `similarity`, `item_id`, `start_word` and `end_word`.

    `benchmark` has `item_id` and `text` columns. Similarity is 1 for an exact match of a full item or section.
    Word offsets are zero-based and end-exclusive. Ties are broken by lowest item id, then earliest position.
    Uncontaminated rows, including those with null or empty text, get similarity 0 and null match details.
    Duplicate rows each get a result. Items that are null or shorter than a seed n-gram never match.
    """
    grouped_sections = _split_benchmark_sections(benchmark, config.seed_words).groupBy(
        "section", "words", "grams"
    )
    sections = materialize(grouped_sections.agg(F.min("item_id").alias("item_id")))
    seeds = materialize(
        sections.select(F.explode(F.array_distinct("grams")).alias("gram"), "section")
    )
    passages = materialize(
        _find_candidate_passages(
            documents, BloomFilter.of(seeds.select("gram")), config.seed_words
        )
    )
    hits = passages.select(
        "document", "number", F.explode(F.array_distinct("grams")).alias("gram")
    )
    candidates = (
        hits.join(seeds, "gram").select("document", "number", "section").distinct()
    )
    section_words = sections.select(
        "section", "item_id", F.col("words").alias("section_words")
    )
    matches = _filter_aligned_pairs(
        candidates.join(section_words, "section").join(
            passages, ["document", "number"]
        ),
        config,
    )
    match_cols = ["similarity", "item_id", "start_word", "end_word"]
    best_matches = matches.groupBy("document").agg(
        F.min(F.struct(-F.col("similarity"), *match_cols)).alias("best")
    )
    best_matches = materialize(
        best_matches.select("document", *(f"best.{name}" for name in match_cols))
    )
    flagged = nest_columns(documents, document=document_key()).join(
        best_matches, "document", "left"
    )
    flagged = flagged.withColumn(
        "contaminated", F.col("similarity").isNotNull()
    ).fillna(0.0, ["similarity"])
    return unnest_columns(flagged, "contaminated", *match_cols)
