"""Detect benchmark contamination in training documents using spaced seeds and only built-in Spark functions.

A seed is the hash of the words selected by a fixed mask at a given position in a text. Because masks skip
positions, a copy with substituted words still shares a seed with its original. Documents and benchmark items
are joined on seed, and each hit is then verified by comparing its context word by word.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import document_key, exclude_documents
from hirelens.operators.membership import apply_bloom_filter
from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize

# Words are compared in lower case, without punctuation.
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Benchmark seeds take about 200 bytes each. Above this threshold, use a salted shuffle join instead of a broadcast.
MAX_BROADCAST_SEEDS = 250_000
# Word matches around a hit are stored as a bitmask that fits in half of a 64-bit long.
WORDS_PER_CHUNK = 32


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: texts overlap if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    To avoid false negatives, for any placement of the mismatches one of the ``masks`` must fit in the window with all
    its 1s on matching words. Items too short for this must match exactly and in full. Items with fewer than
    ``min_item_words`` words are ignored because they are indistinguishable from ordinary language.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    min_item_words: int = 5

    def __post_init__(self):
        if (
            not 0 <= self.substitutions < self.window <= WORDS_PER_CHUNK // 2
            or self.min_item_words < 1
        ):
            raise ValueError(
                f"A window has at most {WORDS_PER_CHUNK // 2} words, and it and an item at least one that agrees"
            )
        mask_placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(mismatch_positions)
                for positions in mask_placements
            ):
                raise ValueError(
                    f"The masks miss an overlap whose words {mismatch_positions} are replaced"
                )

    @property
    def agreeing(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping pair of document ``key`` and benchmark ``item_id``.

    ``matched_words`` counts the document's matching words within the overlaps, which span the zero-based positions
    ``first_word`` to ``last_word``. A span shared by several items is compared once and then attributed to
    each of them, so duplicate items and common prompts add no comparisons. Null and empty texts never match.

    Documents are scanned once. A fixed-size Bloom filter drops nearly all non-matching seeds during the
    scan, so only hits are shuffled, even when the benchmark is too large to broadcast.
    """
    bitmap_df, benchmark_seeds_df = _find_overlapping_words(
        docs, benchmark, config, max_broadcast_seeds
    )
    item_groups_df = benchmark_seeds_df.select("sharers", "items").dropDuplicates(
        ["sharers"]
    )
    item_groups_df = materialize(
        item_groups_df.select("sharers", F.explode("items").alias("item")), "members"
    )
    matches_df = salted_left_join(
        materialize(bitmap_df, "overlaps"),
        item_groups_df,
        "sharers",
        left_id="key",
        right_id="item",
    )
    return _count_matched_words(
        matches_df.select("key", "item.item_id", "start", "bits")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the overlapping item count (``n_items``) for each row of ``docs``.

    ``item_id`` is the item with the most ``matched_words``, with ties broken by lowest id. For a clean document,
    ``item_id`` is null and ``matched_words`` is 0.
    """
    doc_stats_df = (
        find_overlaps(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min(struct(-matched_words AS words, item_id)) AS best"),
        )
    )
    return (
        docs.select(document_key())
        .join(doc_stats_df, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(-best.words, 0) AS matched_words",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows of ``docs`` that overlap any item of ``benchmark`` and return the rest unchanged."""
    bitmap_df, _ = _find_overlapping_words(docs, benchmark, config, MAX_BROADCAST_SEEDS)
    return exclude_documents(
        docs, materialize(bitmap_df.select("key").distinct(), "contaminated")
    )


def _find_overlapping_words(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    max_broadcast_seeds: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the match bitmaps per ``key`` and ``sharers``, and the benchmark seeds with their context spans.

    ``bits`` marks the matching words from position ``start`` onward. Each benchmark span lists all ``items`` that
    contain it. ``sharers`` is a hash of that list and serves as its surrogate key in the join.
    """
    items_df = benchmark.select("item_id", _word_hashes().alias("words"))
    items_df = items_df.withColumn(
        "needed", F.least(F.size("words"), F.lit(config.agreeing))
    )
    items_df = items_df.filter(F.col("needed") >= config.min_item_words)
    min_matches, total_item_words = items_df.agg(
        F.min("needed"), F.sum(F.size("words"))
    ).first()
    masks = config.masks + (
        ("1" * min_matches,) if min_matches and min_matches < config.agreeing else ()
    )
    margin = config.window - min(map(len, masks))

    item_seeds_df = _generate_seeds(
        items_df, masks, margin, config.window, filler=0
    ).filter("inside")
    # Wrap the id in a struct so that collect_set keeps null ids.
    item_seeds_df = item_seeds_df.groupBy("seed", "around", "needed").agg(
        F.expr("sort_array(collect_set(struct(item_id))) AS items")
    )
    item_seeds_df = materialize(
        item_seeds_df.withColumn("sharers", F.xxhash64(F.size("items"), "items")),
        "seeds",
    )
    doc_seeds_df = _generate_seeds(
        docs.select(document_key(), _word_hashes().alias("words")),
        masks,
        margin,
        config.window,
        filler=1,
    )
    doc_seeds_df = apply_bloom_filter(doc_seeds_df, item_seeds_df, "seed")
    lookup_df = item_seeds_df.drop("items").withColumnRenamed("around", "expected")
    if (total_item_words or 0) * len(masks) <= max_broadcast_seeds:
        hits_df = doc_seeds_df.join(F.broadcast(lookup_df), "seed")
    else:
        hits_df = salted_left_join(
            materialize(doc_seeds_df, "hits"), lookup_df, "seed", left_id="key"
        ).filter("needed > 0")
    hit_chunks_df = _verify_seed_hits(hits_df, margin, config.window)
    bitmap_df = (
        hit_chunks_df.groupBy("key", "sharers", "chunk")
        .agg(F.bit_or("bits").alias("bits"))
        .filter("bits != 0")
    )
    return (
        bitmap_df.select(
            "key",
            "sharers",
            (F.col("chunk") * WORDS_PER_CHUNK - margin).alias("start"),
            "bits",
        ),
        item_seeds_df,
    )


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(
    df: DataFrame, masks: tuple[str, ...], margin: int, window: int, filler: int
) -> DataFrame:
    """Generate one ``seed`` per mask and word position (``at``), with context (``around``) from ``margin`` words earlier.

    Texts are padded at both ends with ``filler``. ``inside`` is true if the seed includes no padding.
    """
    padded_words = F.expr(
        f"concat(array_repeat({filler}L, {margin}), words, array_repeat({filler}L, {window}))"
    )
    padded_df = df.withColumn("words", padded_words).withColumn(
        "size", F.size("words") - margin - window
    )
    hash_exprs = [
        "xxhash64({}, {})".format(
            mask_index,
            ", ".join(
                f"words[at + {margin + offset}]"
                for offset, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        padded_df.selectExpr("*", "explode(sequence(0, greatest(size - 1, 0))) AS at")
        .selectExpr("*", f"posexplode(array({', '.join(hash_exprs)})) AS (mask, seed)")
        .withColumn(
            "inside",
            F.col("at") + F.lit([len(mask) for mask in masks])[F.col("mask")]
            <= F.col("size"),
        )
        .withColumn("around", F.slice("words", F.col("at") + 1, margin + window))
        .drop("words", "size", "mask")
    )


def _verify_seed_hits(hits_df: DataFrame, margin: int, window: int) -> DataFrame:
    """Return a bitmask (``bits``) per hit and document ``chunk`` of the matching words in windows with enough matches."""
    match_expr = " | ".join(
        f"if(around[{pos}] = expected[{pos}], {1 << pos}L, 0L)"
        for pos in range(margin + window)
    )
    window_exprs = [
        f"agree & {(1 << window) - 1 << shift}L" for shift in range(margin + 1)
    ]
    verified_expr = " | ".join(
        f"if(bit_count({expr}) >= needed, {expr}, 0L)" for expr in window_exprs
    )
    # A hit can span two chunks. Exploding first makes codegen emit the comparison as a separate method.
    # If inlined into the loop over all seeds, it would make that method too large for the JVM to compile.
    hit_chunks_df = hits_df.withColumn("half", F.explode(F.lit([0, 1]))).withColumn(
        "agree", F.expr(match_expr)
    )
    bits_expr = f"shiftleft({verified_expr}, at % {WORDS_PER_CHUNK}) >> half * {WORDS_PER_CHUNK} & {(1 << WORDS_PER_CHUNK) - 1}"
    return hit_chunks_df.selectExpr(
        "key",
        "sharers",
        f"at div {WORDS_PER_CHUNK} + half AS chunk",
        f"{bits_expr} AS bits",
    )


def _count_matched_words(matches_df: DataFrame) -> DataFrame:
    """Count matched words per document and item, merging the bitmasks first so that no word is counted twice."""
    bitmap_df = matches_df.groupBy("key", "item_id", "start").agg(
        F.bit_or("bits").alias("bits")
    )
    return bitmap_df.groupBy("key", "item_id").agg(
        F.expr("sum(bit_count(bits)) AS matched_words"),
        F.expr("min(start + bit_count((bits & -bits) - 1)) AS first_word"),
        F.expr("max(start + length(bin(bits)) - 1) AS last_word"),
    )
