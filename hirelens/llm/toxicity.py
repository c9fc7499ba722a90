"""Detect toxic passages as maximal scoring segments of word log-odds, tested with extreme-value statistics.

Words associated with toxic texts score their log-odds, and all others get a small negative score. A linear scan
finds every maximal segment (Ruzzo and Tompa, 1999), so a short passage is detected regardless of text length.
In a clean text of n words, the best score follows a Gumbel distribution, P(best < s) = exp(-rate * n * exp(-decay * s))
(Karlin and Altschul, 1990). This gives each segment a p-value. The significant segments are combined into an
evidence statistic, which a logistic regression maps to the document's score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import apply_text_udf
from hirelens.operators.sampling import sample_exact
from hirelens.runtime import materialize

WORD_PATTERN = re.compile(r"\w+")
MAX_EXAMPLES = 50_000
# Dirichlet prior pseudocount per word, split between the classes in proportion to their sizes.
PRIOR_PSEUDOCOUNT = 2.0
# A word needs MIN_LOG_ODDS to enter the lexicon. Few words qualify, so scores are weighted by G-test significance,
# with half weight at HALF_WEIGHT_G_STATISTIC. Words with a weighted score below MIN_WORD_SCORE are dropped.
MIN_LOG_ODDS = 1.5
HALF_WEIGHT_G_STATISTIC = 12.0
MIN_WORD_SCORE = 0.3
# Repeats within this many words of a full-weight occurrence are weaker evidence, weighted 1/2, 1/3, and so on.
REPEAT_WINDOW_WORDS = 50
SIGNIFICANCE_LEVEL = 0.05
TOXICITY_THRESHOLD = 0.5

TOXICITY_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


class Segment(NamedTuple):
    """A half-open index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in order. Runs in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry is (start, end, index of the nearest earlier entry that starts at a lower prefix sum).
    stack: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end, prev_idx = start + 1, len(stack) - 1
        while prev_idx >= 0:
            prev_start, prev_end, prev_link = stack[prev_idx]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_end] >= prefix_sums[end]:
                    break
                start = prev_start
                del stack[prev_idx:]
            prev_idx = prev_link
        stack.append((start, end, prev_idx))
    return [
        Segment(start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in stack
    ]


@dataclass(frozen=True)
class Lexicon:
    """Word scores: ``log_odds`` for words associated with toxic texts, and a negative ``background`` for the rest."""

    log_odds: Mapping[str, float]
    background: float

    def segments(self, words: list[str]) -> list[Segment]:
        """Score ``words``, downweighting nearby repeats, and return the maximal segments."""
        scores = np.fromiter(
            map(self.log_odds.get, words, repeat(self.background)), float, len(words)
        )
        windows: dict[str, tuple[int, int]] = {}
        for pos in np.flatnonzero(scores > 0).tolist():
            window_start, occurrences = windows.get(words[pos], (pos, 0))
            if pos - window_start > REPEAT_WINDOW_WORDS:
                window_start, occurrences = pos, 0
            windows[words[pos]] = window_start, occurrences + 1
            scores[pos] /= occurrences + 1
        return find_maximal_segments(scores)


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of the best segment score in clean texts."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, lengths: np.ndarray, best_scores: np.ndarray) -> "Gumbel":
        """Fit by maximum likelihood to the ``best_scores`` of clean texts, where 0 means a text had no segment.

        A pseudo-observation of score 1 gives a decay of 1, as for true log-odds, if no clean text has a segment.
        """
        num_observed = np.count_nonzero(best_scores) + 1
        decays = np.geomspace(0.05, 5, 101)
        rates = np.array(
            [
                num_observed / (lengths @ np.exp(-decay * best_scores) + 1)
                for decay in decays
            ]
        )
        mle_idx = np.argmax(
            num_observed * np.log(rates * decays) - decays * (best_scores.sum() + 1)
        )
        return cls(float(rates[mle_idx]), float(decays[mle_idx]))

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that a clean text of ``length`` words has a segment scoring at least ``score``."""
        return max(
            -math.expm1(-self.rate * length * math.exp(-self.decay * score)), 1e-300
        )

    def evidence(self, scores: list[float], length: int) -> float:
        """Sum the negative log p-values of the best segment and all other significant ones, then apply asinh."""
        min_p, *other_ps = sorted(self.p_value(score, length) for score in scores) or [
            1.0
        ]
        return math.asinh(
            -math.log(min_p)
            - sum(math.log(p) for p in other_ps if p <= SIGNIFICANCE_LEVEL)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic mapping from evidence to probability."""

    lexicon: Lexicon
    chance: Gumbel
    intercept: float
    slope: float

    def judge(self, text: str) -> tuple[float, list[tuple]]:
        """Return the toxicity score of ``text`` and its significant passages."""
        words = _tokenize(text)
        segments = self.lexicon.segments(words)
        evidence = self.chance.evidence(
            [segment.score for segment in segments], len(words)
        )
        candidates = [
            (segment, self.chance.p_value(segment.score, len(words)))
            for segment in segments
        ]
        candidates = [
            (segment, p) for segment, p in candidates if p <= SIGNIFICANCE_LEVEL
        ]
        spans = (
            [match.span() for match in WORD_PATTERN.finditer(text)]
            if candidates
            else []
        )
        passages = [
            (spans[start][0], spans[end - 1][1], score, p)
            for (start, end, score), p in candidates
        ]
        return float(_sigmoid(self.intercept + self.slope * evidence)), passages


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on a seeded sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored. Duplicate texts count
    as one example, which is toxic if any of their labels is. Calibration uses leave-one-out word counts to score
    each example. If there are no labels, every text scores below the threshold.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) = 1 AS toxic"))
    )
    sample = F.broadcast(sample_exact(doc_labels, max_examples, ["doc_id"]))
    examples = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        sample, "doc_id"
    )
    examples = materialize(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )
    lexicon, *loo_lexicons = _fit_lexicons(examples)

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, scores = [], []
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = _tokenize(text.as_py())
                lengths.append(len(words))
                scores.append(
                    [
                        segment.score
                        for segment in loo_lexicons[is_toxic].segments(words)
                    ]
                )
            columns = [
                batch["toxic"],
                pa.array(lengths, pa.int64()),
                pa.array(scores, pa.list_(pa.float64())),
            ]
            yield pa.record_batch(columns, ["toxic", "length", "scores"])

    scored = (
        examples.mapInArrow(
            score_leave_one_out, "toxic boolean, length long, scores array<double>"
        )
        .toArrow()
        .to_pydict()
    )
    is_toxic = np.array(scored["toxic"], bool)
    best_scores = np.array([max(scores, default=0.0) for scores in scored["scores"]])
    null_dist = Gumbel.fit(
        np.array(scored["length"])[~is_toxic], best_scores[~is_toxic]
    )
    evidence = np.array(
        list(map(null_dist.evidence, scored["scores"], scored["length"]))
    )
    return ToxicityModel(lexicon, null_dist, *_fit_logistic(evidence, is_toxic))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1 and all significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. The result depends
    only on the text, and null or empty text gets the zero-evidence score. Does not shuffle.
    """
    return docs.withColumn(
        "toxicity", apply_text_udf(model.judge, TOXICITY_SCHEMA, "text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return docs.filter(
        apply_text_udf(model.judge, TOXICITY_SCHEMA, "text")["score"] < threshold
    )


def _tokenize(text: str) -> list[str]:
    # Match before lowercasing: lowercasing can split a word, and passage offsets are looked up by word index.
    return " ".join(WORD_PATTERN.findall(text)).lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word, per batch and class."""
    for batch in batches:
        counts_by_class = {False: Counter(), True: Counter()}
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts_by_class[is_toxic].update(set(_tokenize(text.as_py())))
        for is_toxic, counts in counts_by_class.items():
            if counts:
                yield pa.record_batch(
                    {
                        "word": list(counts),
                        "toxic": [is_toxic] * len(counts),
                        "seen": list(counts.values()),
                    }
                )


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return the full lexicon, followed by its leave-one-out variants for a clean and a toxic example."""
    counts = examples.mapInArrow(
        _count_words, "word string, toxic boolean, seen long"
    ).groupBy("word")
    counts = counts.agg(
        F.expr("sum(if(toxic, seen, 0)) AS toxic"),
        F.expr("sum(if(toxic, 0, seen)) AS clean"),
    )
    counts = materialize(counts, "word-counts")
    toxic_total, clean_total = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_prior = toxic_total / (toxic_total + clean_total)
    variants = {
        "all": _log_odds(toxic_count, clean_count, toxic_prior),
        "less_clean": _log_odds(
            toxic_count, F.greatest(clean_count - 1, F.lit(0)), toxic_prior
        ),
        "less_toxic": _log_odds(toxic_count - 1, clean_count, toxic_prior),
    }
    # Safe to collect: this is a subset of the vocabulary of a bounded sample.
    rows = (
        counts.withColumns(variants)
        .filter("less_clean IS NOT NULL")
        .toArrow()
        .to_pylist()
    )
    toxic_background, clean_background = (
        1 - sum(row[name] for row in rows if row["all"]) / total
        for name, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    background = min(math.log(toxic_background / clean_background), -1e-3)
    return [
        Lexicon({row["word"]: row[variant] for row in rows if row[variant]}, background)
        for variant in variants
    ]


def _log_odds(toxic_count: Column, clean_count: Column, toxic_prior: float) -> Column:
    """Return a word's weighted log-odds, or null below the cutoffs. ``toxic_prior`` is the toxic share of all counts."""
    classes = ((toxic_count, toxic_prior), (clean_count, 1 - toxic_prior))
    log_toxic, log_clean = (
        F.log(count / prior + PRIOR_PSEUDOCOUNT) for count, prior in classes
    )
    g_statistic = 2 * sum(
        F.when(
            count > 0, count * F.log(count / ((toxic_count + clean_count) * prior))
        ).otherwise(0.0)
        for count, prior in classes
    )
    score = (log_toxic - log_clean) / (
        1 + F.exp((HALF_WEIGHT_G_STATISTIC - g_statistic) / 2)
    )
    return F.when(
        (log_toxic - log_clean >= MIN_LOG_ODDS) & (score >= MIN_WORD_SCORE), score
    )


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, using Platt's smoothed targets to keep them finite.

    Two pseudo-examples, one clean with zero evidence and one toxic, keep the slope positive when a class is missing.
    """
    evidence = np.append(evidence, [0.0, 3.0])
    is_toxic = np.append(is_toxic, [False, True])
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(coefficients @ features)
        hessian = (features * probs * (1 - probs)) @ features.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features @ (probs - targets))
    # Round so that the result does not depend on floating-point summation order.
    return tuple(coefficients.round(6).tolist())


def _sigmoid(value):
    return 0.5 + 0.5 * np.tanh(value / 2)
