"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Operators that
write files use a scratch directory, and their results are read back from it. Where a result can be expressed in SQL,
a ``*_SQL`` constant next to the function gives the DuckDB reference query, and the tests compare the two.
"""

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    decontamination,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    spans,
    token_files,
    toxicity,
    urls,
)
from hirelens.runtime import create_scratch_dir, repartition_small_scan
from hirelens.sources import files

NUM_SHARDS = 40
SHARD_BALANCE_MODE = "bytes"
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
NUM_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def held_out() -> Column:
    """Return whether a row is in the holdout set: the fifth of the ids whose labels are excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~held_out()),
    )


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus word count, with source weights cycling 3, 1, 2 and at most two epochs each."""
    return mixing.plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def encode_and_digest(
    docs: DataFrame,
    order: Sequence[Column | str] = ("doc_id",),
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``docs`` as token files and return their digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    output_dir = output_dir or create_scratch_dir(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_json, token_files.TokenLayout(EOS_TOKEN_ID), order
    )
    return token_files.digest_token_files(docs.sparkSession, output_dir)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 byte-balanced shards, clustered by language, source and length."""
    output_dir = create_scratch_dir(spark, "shards")
    sharding.write_shards(
        read(spark, data_dir, "documents"),
        output_dir,
        NUM_SHARDS,
        SHARD_DIMENSIONS,
        SHARD_BALANCE_MODE,
    )
    return sharding.read_shards(spark, output_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit(SHARD_BALANCE_MODE).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix uses from each document, with its source's size and target."""
    return plan_default_mix(_read_documents(spark, data_dir)).usage()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words substituted."""
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def toxic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of toxic passages."""
    scored = toxicity.with_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir)
    ).selectExpr(
        "key.doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "leader.doc_id AS component_id",
    )


LINE_FREQUENCY_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, text, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^ \t-\r]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, list_unique(flatten(list([place, place + 1, place + 2])))::BIGINT AS repeated
    FROM (FROM windows WHERE three[3] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, line, count(DISTINCT md5(body)) OVER (PARTITION BY source) AS source_docs,
        count(DISTINCT md5(body)) OVER (PARTITION BY source, coalesce(nullif(letters, ''), line)) AS docs
    FROM (SELECT *, unnest(lines) AS line FROM texts),
        LATERAL (SELECT lower(regexp_replace(line, '[^\pL\pM]', '', 'g')) AS letters)
), removed AS (
    SELECT doc_id, count(*) AS lost_lines, sum(length(line) + 1)::BIGINT AS lost_chars, list(line) AS lost
    FROM counted WHERE docs > 100 OR docs > greatest(4, 0.01 * source_docs) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND length(body) - coalesce(lost_chars, 0) >= greatest(80, length(body) / 2) AS kept,
    coalesce(lost_lines, 0) AS removed_lines, least(coalesce(lost_chars, 0), length(body)) AS removed_chars,
    CASE WHEN text IS NOT NULL THEN md5(coalesce(array_to_string(
        list_filter(string_split(body, chr(10)), lambda line: lost IS NULL OR NOT list_contains(lost, line)), chr(10)
    ), '')) END AS clean_md5
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
"""


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, the MD5 of its cleaned text, and whether it passes the filters."""
    cleaned = quality.strip_frequent_lines(
        quality.with_quality_signals(_read_documents(spark, data_dir))
    )
    return cleaned.selectExpr(
        "doc_id",
        "signals.*",
        "NOT (signals.base_failed OR depleted) AS kept",
        "removed_lines",
        "removed_chars",
        "md5(clean_text) AS clean_md5",
    )


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, count and checksum of each document's token ids in the token files."""
    return encode_and_digest(read(spark, data_dir, "documents"))


def url_rules(
    spark: SparkSession, data_dir: str, url_labels: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL using the host rules, falling back to the mined rules.

    For rule mining, a page is bad if its document is labelled toxic or low quality. The document id is the last
    number in the URL path. ``url_labels`` optionally adds directly labelled URLs, with columns ``url`` and ``bad``.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        urls.extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    labels = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS bad"
    )
    labelled = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(labels, "doc_id")
        .select("url", "bad")
    )
    mined_rules = urls.mine_rules(
        labelled
        if url_labels is None
        else labelled.union(url_labels.select("url", "bad"))
    )
    host_rules = spark.tvf.inline(
        F.array(*[F.struct(*map(F.lit, rule)) for rule in HOST_RULES])
    )
    return urls.classify_urls(
        pages, host_rules.toDF("host", "path", "verdict"), mined_rules
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the regex matches, plus all detected spans."""
    scanned = secret_scan.with_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        scanned, "secrets", [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the regex matches, plus all detected spans."""
    tagger = personal_data.train_tagger(read(spark, data_dir, "documents"))
    tagged = personal_data.with_personal_data(_read_documents(spark, data_dir), tagger)
    return _build_span_report(tagged, "personal_data", personal_data.PATTERN_KINDS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"), "doc_id")


def _build_span_report(
    df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    return df.select(
        "doc_id",
        *[
            F.size(spans.filter_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(
            spans.format_spans(spans.filter_by_kind(spans_col, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )
