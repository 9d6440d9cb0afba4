"""Train a toxicity model from labelled documents: its lexicon, edit distance limits and scoring coefficients."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.llm.fuzzy_trie import MAX_TERM_LETTERS, FuzzyTrie
from viewrec.llm.texts import make_text_udf
from viewrec.llm.toxicity import (
    Term,
    ToxicityModel,
    extract_evidence,
    build_features,
    tokens,
)
from viewrec.sources.scratch import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000
MAX_HARMLESS_WORDS = 50_000
MIN_PRECISION = 0.6
LEADING_WORDS, NOMINATED_WORDS = 2, 6

_PRIOR_STRENGTH = 0.1


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and deduplicate by text; a text is toxic if any label is."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    ).select("doc_id", "toxic")
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return labelled.groupBy("text").agg((F.max("toxic") == 1).alias("is_toxic"))


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of the counts against the base rate, or 0 unless they are mostly toxic."""
    precision = toxic_count / (toxic_count + clean_count)
    ratios = [
        toxic_count * F.log(precision / base_rate),
        clean_count * F.log((1 - precision) / (1 - base_rate)),
    ]
    is_predictive = (precision >= MIN_PRECISION) & (precision > base_rate)
    return F.when(
        is_predictive, sum(F.coalesce(ratio, F.lit(0.0)) for ratio in ratios)
    ).otherwise(0.0)


def _select_candidate_terms(
    occurrences: DataFrame, vocabulary: DataFrame, base_rate: float
) -> list[str]:
    """Select the top-scoring words of each toxic text, to exclude words that merely co-occur with them.

    A word that never ranks in a text's top `LEADING_WORDS` must be selected from texts with different top words,
    so near-duplicates of a single text cannot qualify it.
    """
    strength = _log_likelihood_ratio(F.col("toxic"), F.col("clean"), base_rate).alias(
        "strength"
    )
    scored_words = (
        vocabulary.filter(F.col("toxic") > 1)
        .select("word", strength)
        .filter(F.col("strength") > 0)
    )
    window = Window.partitionBy("example").orderBy(F.desc("strength"), "word")
    top_words = F.slice(
        F.collect_list("word").over(window.rowsBetween(1 - NOMINATED_WORDS, 0)),
        1,
        LEADING_WORDS,
    )
    ranked = occurrences.join(scored_words, "word").withColumns(
        {"place": F.row_number().over(window), "leaders": top_words}
    )
    is_eligible = (
        (F.min("place") <= LEADING_WORDS) | (F.min("leaders") != F.max("leaders"))
    ).alias("stands")
    candidates = (
        ranked.filter(F.col("place") <= NOMINATED_WORDS)
        .groupBy("word", "strength")
        .agg(is_eligible)
        .filter("stands")
    )
    return [
        row.word
        for row in candidates.orderBy(F.desc("strength"), "word")
        .limit(MAX_TERMS)
        .collect()
    ]


def _find_term_variants(vocabulary: DataFrame, candidates: list[str]) -> DataFrame:
    """Fuzzy-match the vocabulary to each candidate `term`, allowing one edit for 4+ letters and two for 7+."""
    trie = FuzzyTrie({word: (len(word) >= 4) + (len(word) >= 7) for word in candidates})

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if matches := list(trie.matches(batch["word"].to_pylist())):
                words, terms, edits = map(pa.array, zip(*matches))
                matched_rows = batch.take(pc.index_in(words, batch["word"]))
                yield matched_rows.append_column("term", terms).append_column(
                    "edits", edits
                )

    return vocabulary.mapInArrow(
        match_batches,
        "word string, toxic bigint, clean bigint, term string, edits bigint",
    )


def _build_lexicon(
    variants: DataFrame, base_rate: float, min_strength: float
) -> ToxicityModel:
    """Build a lexicon of the terms that reach `min_strength`, alone or combined with their variants.

    Variants that recur mostly in clean texts are recorded as harmless. A term's edit distance limit stops short
    of the first distance at which the remaining variants are mostly clean.
    """
    is_harmless = (F.col("clean") > 1) & (F.col("clean") > F.col("toxic"))
    distance_counts = variants.groupBy("term", "edits").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        (F.sum(F.when(~is_harmless, F.col("clean") - F.col("toxic"))) > 1).alias(
            "misleads"
        ),
    )
    window = Window.partitionBy("term").orderBy("edits")
    distance_counts = distance_counts.withColumns(
        {"toxic": F.sum("toxic").over(window), "clean": F.sum("clean").over(window)}
    )
    strength = _log_likelihood_ratio(F.col("toxic"), F.col("clean"), base_rate)
    precision = (F.col("toxic") + base_rate) / (F.col("toxic") + F.col("clean") + 1)
    term_stats = distance_counts.groupBy("term").agg(
        F.max(F.struct(strength.alias("strength"), precision.alias("weight"))).alias(
            "best"
        ),
        F.min(F.when(F.col("misleads"), F.col("edits") - 1)).alias("safe_edits"),
    )
    max_edits_by_length = (F.length("term") >= 4).cast("int") + (
        F.length("term") >= 7
    ).cast("int")
    significant_terms = term_stats.filter(F.col("best.strength") >= min_strength)
    terms = significant_terms.select(
        "term", "best.weight", F.least("safe_edits", max_edits_by_length)
    ).collect()
    harmless = (
        variants.filter(is_harmless)
        .join(significant_terms, "term", "left_semi")
        .select("word", "clean")
        .distinct()
    )
    harmless = (
        harmless.orderBy(F.desc("clean"), "word").limit(MAX_HARMLESS_WORDS).collect()
    )
    return ToxicityModel(
        {term: Term(weight, edits) for term, weight, edits in sorted(terms)},
        frozenset(row.word for row in harmless),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the coefficients by logistic regression, regularised towards the defaults, with non-negative slopes."""
    evidence = examples.select(
        "is_toxic", extract_evidence("text", model).alias("found")
    )
    grouped = np.array(
        sorted(
            evidence.groupBy("is_toxic", *build_features(F.col("found")))
            .count()
            .collect()
        ),
        float,
    )
    labels = grouped[:, 0]
    features = grouped[:, 1:-1]
    counts = grouped[:, -1]
    prior = np.array(model.coefficients)
    coefficients = prior.copy()
    is_slope = np.arange(len(prior)) > 0
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        is_free = ~(is_slope & (coefficients <= 0) & (gradient < 0))
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] += step / max(1, np.abs(step).max())
        coefficients[is_slope] = coefficients[is_slope].clip(min=0)
    return replace(model, coefficients=tuple(coefficients.tolist()))


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = (
        {word for word in tokens(text) if 1 < len(word) <= MAX_TERM_LETTERS}
        for text in texts.to_pylist()
    )
    return pa.array(map(list, words), pa.list_(pa.string()))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full texts of at most `max_examples` of the `labels` (`doc_id`, `toxic` 0 or 1).

    Other label values and null ids are ignored, and identical texts are deduplicated. If either class has no
    examples, the lexicon is empty and every text gets the same low score.
    """
    examples = materialize(_sample_examples(documents, labels, max_examples))
    num_toxic, total = examples.agg(F.count_if("is_toxic"), F.count("*")).first()
    if not 0 < num_toxic < total:
        return ToxicityModel({})
    word = F.explode(
        make_text_udf("array<string>", lambda: _distinct_words)("text")
    ).alias("word")
    counts = [
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("clean"),
    ]
    vocabulary = materialize(
        examples.select("is_toxic", word).groupBy("word").agg(*counts)
    )
    toxic_occurrences = examples.filter("is_toxic").select(
        F.xxhash64("text").alias("example"), word
    )
    variants = materialize(
        _find_term_variants(
            vocabulary,
            _select_candidate_terms(toxic_occurrences, vocabulary, num_toxic / total),
        )
    )
    # Multiple-testing threshold: about one recurring word reaches this likelihood ratio by chance.
    min_strength = math.log(
        vocabulary.filter(F.col("toxic") + F.col("clean") > 2).count() + 1
    )
    return _calibrate_model(
        _build_lexicon(variants, num_toxic / total, min_strength), examples
    )
