"""Suggest dictionary keywords: terms that appear in the same contexts as known skills.

Postings mention skills in stock phrases such as 'experience with _ and'. The tokens around the slot are
its context (the ``frame`` column). Contexts that occur with many distinct known skills are learned first,
and any other term found in them is a candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.matching import dedup_keywords
from hirelens.operators.membership import apply_bloom_filter, flag_members
from hirelens.operators.numbering import top_k, top_k_per_group
from hirelens.runtime import checkpoint, materialize

# Sentence delimiters other than newline. Literal replacement is several times faster than a regex.
SENTENCE_DELIMITERS = (". ", "! ", "? ", "。")
# Matches a word, including symbols in tool names such as 'c++', '.net' or 'ci/cd', or any other non-space character.
TOKEN_PATTERN = r"(?U)(?:(?<!\w)\.)?\w++(?:[-./]\w++)*+[+#]*+|\S"
STANDALONE_PUNCTUATION_PATTERN = r"(?U)(?:^| )\W(?: |$)"
MAX_TERM_WORDS = 3
# Context of the span of ``words`` tokens starting at index ``at``: a hash of the two tokens before and the one after.
CONTEXT_HASH_EXPR = (
    "xxhash64(tokens[at - 2], tokens[at - 1], get(tokens, at + words)) AS frame"
)

# A trusted context needs this many distinct known skills, accounting for at least this share of its occurrences.
MIN_CONTEXT_SKILLS = 5
MIN_CONTEXT_PRECISION = 0.5
# A candidate must appear in this many distinct trusted contexts, so one sentence cannot produce a keyword.
MIN_TERM_CONTEXTS = 3
# A candidate with at least this character trigram similarity to a known skill is treated as a spelling variant.
MIN_SYNONYM_SIMILARITY = 0.55


def suggest_skill_keywords(
    postings: DataFrame, dictionary: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` terms missing from the dictionary, ranked by context count and then sentence count.

    ``sentence_count`` is the number of distinct sentences with the term in a trusted context, and
    ``frame_count`` is the number of those contexts. ``confidence`` is the weighted mean share of known skills
    in those contexts. ``kind`` is 'synonym' if the term is spelled like its ``similar_skill``. Otherwise it
    is 'keyword', and ``similar_skill`` is the skill with the most similar context distribution. That
    skill's ``skill_category`` is a suggested category for the term.
    """
    normalized_name = F.array_join(_tokenize(F.col("skill_name")), " ")
    known_terms = broadcast_if_small(
        dictionary.select(normalized_name.alias("term")).distinct()
    )
    term_contexts = _find_terms_in_trusted_contexts(
        _tokenize_sentences(postings), known_terms
    )

    unknown_terms = term_contexts.filter(
        ~F.col("known") & ~F.col("term").rlike(STANDALONE_PUNCTUATION_PATTERN)
    )
    candidates = unknown_terms.groupBy("term").agg(
        F.sum("uses").alias("sentence_count"),
        F.count("*").alias("frame_count"),
        F.expr("sum(uses * precision) / sum(uses) AS confidence"),
    )
    term_order = (F.desc("frame_count"), F.desc("sentence_count"), "term")
    top_terms = checkpoint(
        top_k(
            _drop_redundant_terms(
                candidates.filter(F.col("frame_count") >= MIN_TERM_CONTEXTS),
                known_terms,
            ),
            k,
            *term_order,
        )
    )

    skills = dedup_keywords(dictionary).select(
        normalized_name.alias("skill"), "skill_name", "skill_category"
    )
    matches = _match_by_trigram_similarity(top_terms, known_terms).union(
        _match_by_context_similarity(top_terms, term_contexts)
    )
    match_order = (F.col("kind") != "synonym", F.desc("similarity"), "skill_name")
    best_matches = top_k_per_group(
        matches.join(skills, "skill"), "term", 1, *match_order
    ).drop("rank")
    return (
        top_terms.join(best_matches, "term")
        .orderBy("rank")
        .selectExpr(
            "rank",
            "term",
            "kind",
            "skill_name AS similar_skill",
            "skill_category",
            "sentence_count",
            "frame_count",
            "confidence",
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _tokenize_sentences(postings: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each sentence, padded with two leading empty tokens and one trailing.

    Sentences are deduplicated so that boilerplate and reposts do not inflate the counts.
    """
    text = F.col("description")
    for delimiter in SENTENCE_DELIMITERS:
        text = F.replace(text, F.lit(delimiter), F.lit(delimiter + "\n"))
    sentences = postings.select(F.explode(F.split(text, "\n")).alias("line"))
    sentences = sentences.select(F.trim("line").alias("sentence")).distinct()
    padded = F.concat(F.lit(["", ""]), _tokenize(F.col("sentence")), F.lit([""]))
    return checkpoint(sentences.select(padded.alias("tokens"))).filter(
        "size(tokens) > 3"
    )


def _find_seed_contexts(positions: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Return contexts with enough distinct known skills. Only positions matching a skill's first word are checked."""
    skills = known_terms.selectExpr("split(term, ' ') AS skill").selectExpr(
        "skill", "size(skill) AS words"
    )
    first_word_matches = positions.join(
        skills.filter(F.col("words") <= MAX_TERM_WORDS), F.expr("tokens[at] = skill[0]")
    )
    seeds = first_word_matches.filter(
        "slice(tokens, at + 1, words) = skill"
    ).selectExpr(CONTEXT_HASH_EXPR, "skill")
    counts = seeds.groupBy("frame").agg(F.count_distinct("skill").alias("skills"))
    return materialize(
        counts.filter(F.col("skills") >= MIN_CONTEXT_SKILLS).select("frame"), "frames"
    )


def _find_terms_in_trusted_contexts(
    sentences: DataFrame, known_terms: DataFrame
) -> DataFrame:
    """Count the ``uses`` of each ``term`` per trusted context, with a ``known`` flag and the context's ``precision``."""
    positions = sentences.selectExpr(
        "tokens", "explode(sequence(2, size(tokens) - 2)) AS at"
    )
    spans = positions.withColumn(
        "words",
        F.expr(f"explode(sequence(1, least({MAX_TERM_WORDS}, size(tokens) - 1 - at)))"),
    )
    seed_contexts = _find_seed_contexts(positions, known_terms)
    # The Bloom filter on the context hash drops nearly all spans before their term strings are built.
    candidate_spans = apply_bloom_filter(
        spans.selectExpr("*", CONTEXT_HASH_EXPR), seed_contexts, "frame"
    )
    counts = candidate_spans.groupBy(
        "frame", F.expr("array_join(slice(tokens, at + 1, words), ' ') AS term")
    )
    counts = counts.agg(F.count("*").alias("uses")).join(
        seed_contexts, "frame", "left_semi"
    )
    term_contexts = checkpoint(flag_members(counts, known_terms, "term", "known"))
    precision = term_contexts.groupBy("frame").agg(
        F.expr("sum(if(known, uses, 0)) / sum(uses) AS precision")
    )
    return term_contexts.join(
        broadcast_if_small(
            precision.filter(F.col("precision") >= MIN_CONTEXT_PRECISION)
        ),
        "frame",
    )


def _drop_redundant_terms(candidates: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Drop terms that contain a known skill or a more frequent candidate as a subphrase."""
    spans = [
        (start, size)
        for size in range(1, MAX_TERM_WORDS)
        for start in range(1, MAX_TERM_WORDS - size + 2)
    ]
    ngrams = F.array(
        *[F.array_join(F.slice(F.split("term", " "), *span), " ") for span in spans]
    )
    subphrases = candidates.select(
        "term", "sentence_count", F.explode(ngrams).alias("part")
    )
    base_terms = candidates.selectExpr("term AS part", "sentence_count AS core_count")
    base_terms = base_terms.union(known_terms.selectExpr("term", "NULL"))
    redundant = subphrases.join(base_terms, "part").filter(
        "core_count IS NULL OR core_count > sentence_count"
    )
    return candidates.join(redundant, "term", "left_anti")


def _match_by_trigram_similarity(terms: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Match ``terms`` to similarly spelled known skills, using the Dice coefficient of their character trigrams."""

    def explode_trigrams(df: DataFrame, output_col: str) -> DataFrame:
        normalized = F.concat(
            F.lit("^"), F.regexp_replace("term", r"[\s./-]", ""), F.lit("$")
        )
        trigrams = F.array_distinct(
            F.regexp_extract_all(normalized, F.lit("(?=(...))"), 1)
        )
        return df.select("term", F.size(trigrams), F.explode(trigrams)).toDF(
            output_col, f"{output_col}_size", "trigram"
        )

    shared_trigrams = explode_trigrams(terms, "term").join(
        explode_trigrams(known_terms, "skill"), "trigram"
    )
    similarities = shared_trigrams.groupBy("term", "skill").agg(
        F.expr("2 * count(*) / max(term_size + skill_size) AS similarity")
    )
    return similarities.filter(
        F.col("similarity") >= MIN_SYNONYM_SIMILARITY
    ).withColumn("kind", F.lit("synonym"))


def _match_by_context_similarity(
    terms: DataFrame, term_contexts: DataFrame
) -> DataFrame:
    """Match ``terms`` to known skills that share a context, scored by the overlap of their context distributions."""
    shares = term_contexts.selectExpr(
        "*", "uses / sum(uses) OVER (PARTITION BY term) AS share"
    )
    skill_shares = shares.filter("known").selectExpr(
        "frame", "term AS skill", "share AS skill_share"
    )
    shared_contexts = shares.join(terms, "term", "left_semi").join(
        skill_shares, "frame"
    )
    similarities = shared_contexts.groupBy("term", "skill").agg(
        F.expr("round(sum(least(share, skill_share)), 9) AS similarity")
    )
    return similarities.withColumn("kind", F.lit("keyword"))
