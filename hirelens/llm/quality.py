"""Text quality signals, and removal of boilerplate lines that recur across a host's documents."""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import document_key, apply_text_udf
from hirelens.llm.spans import let
from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize, run_concurrently

SYMBOL_PATTERN = re.compile(rb"[#*$%&|<>]")
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text left.

    A line is removed if it appears in more than ``max_docs`` of a host's documents. To cover small hosts, it is also
    removed if it appears in more than both ``max_share`` of them and ``free_docs`` documents. A document is flagged
    as ``depleted`` if less than ``min_kept_share`` of its characters, or fewer than ``min_kept_chars``, remain.
    """

    max_docs: int = 100
    max_share: float = 0.01
    free_docs: int = 4
    min_kept_share: float = 0.5
    min_kept_chars: int = 80


def text_signals(text: str) -> tuple[int, int, int, int, int, bool]:
    """Compute the signals described in :func:`with_quality_signals` for a single text."""
    encoded = text.encode()
    words = encoded.split()
    word_chars = len(text) - (len(encoded) - sum(map(len, words)))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    n_repeats = _count_repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeats > MAX_REPEAT_PERCENT * len(words)
    return (
        len(words),
        word_chars,
        len(SYMBOL_PATTERN.findall(encoded)),
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add a ``signals`` column of metrics computed from each row's text alone. All counts are 0 for a null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    ``base_failed`` flags texts with fewer than 50 words, or with more than half of their words repeated.
    """
    return docs.withColumn(
        "signals", apply_text_udf(text_signals, SIGNALS_SCHEMA, "text")
    )


def strip_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text`` (the text without boilerplate), ``removed_lines``, ``removed_chars`` and ``depleted``.

    Lines are normalised to their lowercased letters, so templates match despite dates, counters and punctuation.
    Lines without letters are compared verbatim, and blank lines are always kept. Identical texts count as one
    document, so duplicates do not turn each other into boilerplate. Null hosts are grouped as one host. A null text
    stays null and is flagged as depleted.

    Only hashes are counted, with map-side partial aggregation, so hot hosts and lines do not cause skew. The
    ``depleted`` flag does not need the text, so texts are joined to their removed lines only if ``clean_text`` is used.
    """
    key = (
        document_key()
        .withField("site", F.xxhash64(host))
        .withField("chars", F.nvl(F.length("text"), F.lit(0)))
    )
    lines = docs.select(key.alias("key"), "text")
    lines = lines.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    letters = F.nullif(
        F.lower(F.regexp_replace("line", r"[^\p{L}\p{M}]+", "")), F.lit("")
    )
    line_hash = F.xxhash64("key.site", F.nvl(letters, "line")).alias("hash")
    lines = lines.filter(F.col("line").rlike(r"\S")).select(
        "key", "line_no", F.length("line").alias("chars"), line_hash
    )
    lines = materialize(lines, "lines").withColumn("site", F.col("key.site"))

    boilerplate = salted_left_join(
        lines, _find_frequent_lines(lines, limits), "hash", left_id="key"
    ).filter("frequent")
    # Store the join key under an output column's name, so no temporary column can collide with an input column.
    removed = boilerplate.groupBy(F.col("key").alias("depleted")).agg(
        F.expr("collect_set(struct(line_no, chars)) AS lines")
    )
    # A shuffled hash join streams the texts, whereas a sort-merge join would have to sort them.
    removed = materialize(removed, "removed-lines").hint("shuffle_hash")
    df = docs.withColumn("depleted", key)
    df = df.join(removed, df.depleted == removed.depleted, "left").drop(
        removed.depleted
    )
    return df.withColumns(
        _build_cleaned_columns(removed.lines, F.col("depleted.chars"), limits)
    ).drop(removed.lines)


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the ``hash`` of each line that exceeds its host's frequency threshold, with a ``frequent`` flag."""
    doc_count = F.count_distinct("key.text_hash")
    line_counts = lines.groupBy("site", "hash").agg(doc_count.alias("docs"))
    line_counts = line_counts.filter(
        F.col("docs") > min(limits.free_docs, limits.max_docs)
    )
    line_counts, site_counts = run_concurrently(
        lines.sparkSession,
        lambda: materialize(line_counts, "shared-lines"),
        lambda: materialize(
            lines.groupBy("site").agg(doc_count.alias("site_docs")), "sites"
        ),
    )
    is_frequent = (F.col("docs") > limits.max_docs) | (
        F.col("docs") > limits.max_share * F.col("site_docs")
    )
    frequent_lines = salted_left_join(
        line_counts, site_counts, "site", left_id="hash"
    ).filter(is_frequent)
    return materialize(
        frequent_lines.select("hash", F.lit(True).alias("frequent")), "frequent-lines"
    )


def _build_cleaned_columns(
    removed: Column, n_chars: Column, limits: BoilerplateThresholds
) -> dict[str, Column]:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    removed_chars = F.aggregate(
        removed, F.lit(0), lambda acc, line: acc + line["chars"] + 1
    )
    removed_chars = F.least(n_chars, F.nvl(removed_chars, F.lit(0)))
    return {
        "clean_text": F.when(removed.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), join_kept_lines)
        ),
        "removed_lines": F.nvl(F.array_size(removed), F.lit(0)).cast("long"),
        "removed_chars": removed_chars.cast("long"),
        "depleted": n_chars - removed_chars
        < F.greatest(F.lit(limits.min_kept_chars), limits.min_kept_share * n_chars),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool))))
