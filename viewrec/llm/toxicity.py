"""Lexicon-based toxicity scoring with fuzzy matching and context-dependent weights."""

import re
from bisect import bisect
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.llm.fuzzy_trie import FuzzyTrie
from viewrec.llm.rows import nest_columns, unnest_columns
from viewrec.llm.texts import make_text_udf

THRESHOLD = 0.7
MAX_CACHED_WORDS = 500_000

# Term weight multipliers, and context window sizes in words.
PER_EDIT = 0.85
QUOTED = 0.25
REPORTED = 0.5
ADDRESSED = 1.5
CUE_WINDOW = 5
QUOTATION_WINDOW = 40
BURST_WINDOW = 50

QUOTATION_MARKS = '"“”„«»'
# English, German, French and Spanish cue words for reported or discussed speech, and for direct address.
REPORTING_WORDS = frozenset(
    "said says wrote called quoted quote word term insult slur "
    "sagte schrieb nannte zitat wort begriff "
    "dit écrit traité citation mot terme "
    "dijo escribió llamó cita palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)

_TOKEN_PATTERN = re.compile(rf"\w+|[{QUOTATION_MARKS}]")
_EVIDENCE_SCHEMA = (
    "n_words bigint, n_hits bigint, n_quoted bigint, total double, burst double"
)


@dataclass(frozen=True)
class Term:
    """A lexicon entry's toxicity weight (0 to 1) and the maximum edit distance for a match."""

    weight: float = 1.0
    edits: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with a lexicon of lowercase `terms` and an allowlist of similar but `harmless` words.

    `coefficients` follow the order of `build_features`. The defaults suit a hand-written lexicon.
    """

    terms: Mapping[str, Term]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-4.0, 2.0, 2.0, 2.0)


def tokens(text: str | None) -> list[str]:
    """Split a text into lowercase words and quotation marks."""
    return _TOKEN_PATTERN.findall(text.lower()) if text else []


def _find_quote_positions(words: list[str]) -> list[int]:
    """Return alternating opening and closing quote positions, ignoring marks unmatched within `QUOTATION_WINDOW`."""
    positions, open_pos = [], None
    for pos in (pos for pos, word in enumerate(words) if word in QUOTATION_MARKS):
        if open_pos is not None and pos - open_pos <= QUOTATION_WINDOW:
            positions += [open_pos, pos]
            open_pos = None
        else:
            open_pos = pos
    return positions


class _EvidenceExtractor:
    """Extracts lexicon match statistics from texts, caching the trie lookup for each distinct word."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.trie = FuzzyTrie({word: term.edits for word, term in model.terms.items()})
        self.seen: set[str] = set()
        self.weights: dict[str, float] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.seen) > MAX_CACHED_WORDS:
            self.seen, self.weights = set(), {}
        tokenized_texts = list(map(tokens, texts.to_pylist()))
        unseen = set(chain.from_iterable(tokenized_texts)) - self.seen
        self.seen |= unseen
        for word, term, edits in self.trie.matches(list(unseen - self.model.harmless)):
            self.weights[word] = max(
                self.weights.get(word, 0),
                self.model.terms[term].weight * PER_EDIT**edits,
            )
        columns = list(zip(*map(self._evidence, tokenized_texts)))
        return pa.StructArray.from_arrays(
            columns, ["n_words", "n_hits", "n_quoted", "total", "burst"]
        )

    def _evidence(self, words: list[str]) -> tuple[int, int, int, float, float]:
        if self.weights.keys().isdisjoint(words):
            return len(words), 0, 0, 0.0, 0.0
        hit_positions = [pos for pos, word in enumerate(words) if word in self.weights]
        quote_positions = _find_quote_positions(words)
        weights, n_quoted = [0.0], 0
        for pos in hit_positions:
            context = words[max(0, pos - CUE_WINDOW) : pos + CUE_WINDOW + 1]
            is_quoted = bisect(quote_positions, pos) % 2
            factor = (
                QUOTED
                if is_quoted
                else 1 if SECOND_PERSON_WORDS.isdisjoint(context) else ADDRESSED
            )
            weights.append(
                self.weights[words[pos]]
                * factor
                * (1 if REPORTING_WORDS.isdisjoint(context) else REPORTED)
            )
            n_quoted += is_quoted
        prefix_sums = np.cumsum(weights)
        window_sums = (
            prefix_sums[
                np.searchsorted(hit_positions, np.add(hit_positions, BURST_WINDOW))
            ]
            - prefix_sums[:-1]
        )
        return (
            len(words),
            len(hit_positions),
            n_quoted,
            float(prefix_sums[-1]),
            float(window_sums.max()),
        )


def extract_evidence(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column of lexicon match statistics for each text.

    The fields are `n_words`, `n_hits`, `n_quoted` (hits inside quotes), `total` (sum of hit weights) and
    `burst` (largest sum of hit weights in any window of `BURST_WINDOW` words).
    """
    return make_text_udf(_EVIDENCE_SCHEMA, lambda: _EvidenceExtractor(model))(text)


def build_features(evidence: Column) -> list[Column]:
    """Return the intercept term and log1p of the total weight, peak window weight and weight per 100 words."""
    density = 100 * evidence["total"] / (evidence["n_words"] + BURST_WINDOW)
    return [
        F.lit(1.0),
        F.log1p(evidence["total"]),
        F.log1p(evidence["burst"]),
        F.log1p(density),
    ]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`), `n_hits` and `n_quoted` columns.

    The score depends only on the full `text` and requires no shuffle. Hits are down-weighted inside quotes
    or near a reporting word, and up-weighted near a second-person word. A null or empty text gets the same
    score as any text without hits.
    """
    nested = nest_columns(documents, found=extract_evidence("text", model))
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(
            model.coefficients, build_features(F.col("found"))
        )
    )
    scored = nested.select(
        "row",
        (1 / (1 + F.exp(-logit))).alias("score"),
        "found.n_hits",
        "found.n_quoted",
    )
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return unnest_columns(scored, "score", "predicted", "n_hits", "n_quoted")
