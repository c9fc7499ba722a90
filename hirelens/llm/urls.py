"""Classify URLs using host rules and association rules mined from labelled URLs.

Everything runs in the JVM, using built-in functions and Spark's FP-growth.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import replicate_rows
from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MINED_RULES_SCHEMA = (
    "tokens array<string>, anchor string, support long, confidence double"
)
# FP-growth enumerates every subset of a basket, so long baskets are split into unions of groups of this size.
TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens. Its support, the number of bad URLs containing all of them, must reach
    ``min_count``, a ``min_support`` fraction of all labelled URLs, and a ``min_confidence`` fraction of matching URLs.
    """

    max_tokens: int = 3
    min_count: int = 8
    min_support: float = 0.0005
    min_confidence: float = 0.9


def extract_host(url: Column | str) -> Column:
    """Return the host with ASCII letters lowercased; empty if the URL is null or has no ``://``."""
    return F.translate(
        _extract_url_part(url, 1), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column | str) -> Column:
    """Return the path without the query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct alphabetic tokens, lowercased and prefixed with their part, such as ``host:casino``."""

    def tokenize_part(group: int, part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict a bad URL, with their ``support`` and ``confidence``.

    ``labelled_urls`` has ``url`` and the boolean ``bad``; rows with a null are ignored. Duplicate URLs count once,
    as bad if any of their labels is. FP-growth generates candidate itemsets that are frequent in bad URLs, which are
    then counted exactly over all URLs. A rule's ``anchor`` is its rarest token and serves as its join key.
    """
    urls = (
        labelled_urls.select("url", "bad")
        .dropna()
        .groupBy("url")
        .agg(F.max("bad").alias("bad"))
    )
    urls = materialize(
        urls.select("url", "bad", tokenize_url("url").alias("has")), "labelled-urls"
    )
    min_count = max(config.min_count, math.ceil(config.min_support * urls.count()), 1)
    url_tokens = urls.select("url", "bad", F.explode("has").alias("token"))
    token_counts = url_tokens.groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("bad").alias("support")
    )
    token_counts = materialize(
        token_counts.filter(F.col("support") >= min_count).drop("support"), "url-tokens"
    )

    frequent_tokens = salted_left_join(
        url_tokens.filter("bad"), token_counts, "token", left_id="url"
    ).filter("urls IS NOT NULL")
    baskets = frequent_tokens.groupBy("url").agg(
        F.expr("sort_array(collect_list(struct(urls, token))) AS items")
    )
    baskets = materialize(
        _split_long_baskets(baskets, config.max_tokens), "url-baskets"
    )
    if (num_baskets := baskets.count()) < min_count:
        return baskets.limit(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{MINED_RULES_SCHEMA}>>"))
        )
    candidates = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets).freqItemsets
    )
    candidates = candidates.filter(F.size("items") <= config.max_tokens)
    candidates = candidates.selectExpr(
        "sort_array(items.token) AS tokens", "array_min(items).token AS anchor"
    )

    rule_stats = _match_token_rules(
        urls, "url", materialize(candidates, "proposed-rules")
    ).groupBy("tokens", "anchor")
    rule_stats = rule_stats.agg(
        F.count_if("bad").alias("support"),
        F.expr("count_if(bad) / count(*) AS confidence"),
    )
    meets_thresholds = (F.col("support") >= min_count) & (
        F.col("confidence") >= config.min_confidence
    )
    rules = materialize(rule_stats.filter(meets_thresholds), "strong-rules")
    supersets = _match_token_rules(
        rules.selectExpr("tokens AS has"), "has", rules
    ).filter("tokens != has")
    return materialize(
        rules.join(supersets.selectExpr("has AS tokens"), "tokens", "left_anti"),
        "mined-rules",
    )


def classify_urls(
    pages: DataFrame, host_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each row of ``pages``.

    ``host_rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest match is the ``rule`` and sets the verdict; block
    wins ties. Any other URL is blocked if it contains all tokens of a mined rule and allowed otherwise, including
    null or malformed URLs. ``mined_rule`` holds the tokens of the matching mined rule with the highest confidence.
    """
    page_key = F.struct("page_id", "url").alias("page")
    pages = materialize(
        pages.groupBy(page_key).agg(F.count("*").alias("copies")), "urls"
    )
    pages = pages.withColumns(
        {"host": extract_host("page.url"), "path": extract_path("page.url")}
    )
    mined_matches = _match_token_rules(
        pages.select("page", tokenize_url("page.url").alias("has")), "page", mined_rules
    )
    mined_matches = mined_matches.groupBy("page").agg(
        F.expr("max(struct(confidence, support, tokens)).tokens AS mined_rule")
    )
    joined = pages.join(
        _match_longest_host_rules(pages, host_rules), "page", "left"
    ).join(mined_matches, "page", "left")
    return replicate_rows(joined, "copies").selectExpr(
        "page.page_id",
        "host",
        "path",
        "best.rule",
        "coalesce(best.verdict, if(mined_rule IS NULL, 'allow', 'block')) AS verdict",
        "array_join(mined_rule, ' ') AS mined_rule",
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket's ``items`` into groups and return every union of ``max_tokens`` groups.

    Short baskets are unchanged. Every candidate itemset is contained in some union, so no rule is lost, and the
    cost of a long URL is polynomial instead of exponential.
    """
    num_groups_expr = (
        f"greatest(int(ceil(size(items) / {TOKENS_PER_GROUP})), {max_tokens})"
    )
    unions = baskets.selectExpr("items", "-1 AS last", "slice(items, 1, 0) AS union")
    for remaining in range(max_tokens, 0, -1):
        unions = unions.withColumn(
            "last",
            F.expr(f"explode(sequence(last + 1, {num_groups_expr} - {remaining}))"),
        )
        group = F.slice("items", F.col("last") * TOKENS_PER_GROUP + 1, TOKENS_PER_GROUP)
        unions = unions.withColumn("union", F.concat("union", group))
    return unions.select(F.col("union").alias("items"))


def _match_token_rules(df: DataFrame, id_col: str, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its ``has`` array. Joining on ``anchor`` limits candidates."""
    candidates = salted_left_join(
        df.withColumn("anchor", F.explode("has")), rules, "anchor", left_id=id_col
    )
    return candidates.filter("array_size(array_except(tokens, has)) = 0")


def _match_longest_host_rules(pages: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Return each matched ``page`` with its longest host rule as ``best``, joining on the suffixes of its host."""
    rules = host_rules.select(
        F.translate("host", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()).alias("domain"),
        F.nvl("path", F.lit("")).alias("prefix"),
        "verdict",
    ).dropna()
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    candidates = pages.selectExpr("page", "path", f"explode({suffixes_expr}) AS domain")
    matches = salted_left_join(candidates, rules, "domain", left_id="page").filter(
        "startswith(path, prefix)"
    )
    matches = matches.withColumn("rule", F.concat("domain", "prefix"))
    return matches.groupBy("page").agg(
        F.expr("max(struct(length(rule), verdict, rule)) AS best")
    )
