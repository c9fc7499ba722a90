"""Near-duplicate detection with SimHash fingerprints, using deletion-variant signatures to find candidate pairs.

When fingerprints are split into ``max_distance // 2 + 1`` segments, two near duplicates differ by at most one bit
in some segment. They then share a variant of that segment with one bit replaced by a wildcard. Segments are twice
as long as exact matching would allow, so there are far fewer false-positive candidates.

The wildcard is encoded as 0, so every variant at a 0 bit equals the segment itself, which is stored once as the
fingerprint's bucket signature. For any near-duplicate pair, one fingerprint probes the bucket of the other.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.documents import (
    document_key,
    with_document_key,
    apply_text_udf,
    exclude_documents,
)
from hirelens.operators.graphs import connected_components
from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Buckets with more fingerprints than this are split by signatures of the bits outside their segment.
MAX_BUCKET_SIZE = 256
SHINGLES_PER_STEP = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint of ``text`` as a signed long: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a text with no words gives 0.
    """
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint``, and the key of its group's canonical document (``leader``).

    A group is a connected component of fingerprints, with edges between those within Hamming distance
    ``max_distance``. The leader has the smallest id, with nulls last. Null and blank texts have fingerprint 0 and
    are matched like any other. Fingerprints are deduplicated first, so exact duplicates never generate pairs.
    """
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "long", "text"
    )
    fingerprints = materialize(
        docs.select(document_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL AS unnumbered, key)) AS first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key, F.count("*").alias("rows")),
        "distinct",
    )

    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_leaders = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("head"))
    )
    labeled = salted_left_join(
        components,
        materialize(component_leaders, "heads"),
        "component",
        left_id="fingerprint",
    )
    duplicated = distinct.join(labeled, "fingerprint", "left").filter(
        "rows > 1 OR head IS NOT NULL"
    )
    leaders = materialize(
        duplicated.selectExpr("fingerprint", "coalesce(head, first).key AS leader"),
        "leaders",
    )
    grouped = salted_left_join(fingerprints, leaders, "fingerprint", left_id="key")
    return grouped.select(
        "key", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: its leader. If that key is duplicated, other columns break the tie."""
    key_counts = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", "leader")
        .count()
    )
    duplicate_keys = key_counts.filter("key != leader OR count > 1").selectExpr(
        "key", "key = leader AS leads"
    )
    duplicate_keys = materialize(duplicate_keys, "surplus")
    unique_docs = exclude_documents(docs, duplicate_keys)
    duplicated_leaders = duplicate_keys.filter("leads")
    if duplicated_leaders.isEmpty():
        return unique_docs
    leader_rows = with_document_key(docs).join(duplicated_leaders, "key", "left_semi")
    leader_rows = leader_rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy(F.to_json("doc")))
    )
    return unique_docs.union(leader_rows.filter("copy = 1").select("doc.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, with the same components as all near-duplicate pairs.

    Skewed buckets are split rather than dropped. Candidates in an oversized bucket already match on its segment, so
    the search repeats on their remaining bits until no bucket is oversized or too few bits are left to split on.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    num_segments = max_distance // 2 + 1
    width = FINGERPRINT_BITS
    edge_dfs = []
    candidates = fingerprints.selectExpr(
        "fingerprint", "0L AS signature", "fingerprint AS rest"
    )
    while True:
        segments = candidates.select(
            "fingerprint", "signature", F.inline(_split_segments(width, num_segments))
        )
        buckets = segments.selectExpr(
            "fingerprint", "xxhash64(signature, number, segment) AS signature"
        )
        probes = _generate_signatures(segments, -(-width // num_segments))
        width -= width // num_segments
        if width < num_segments:
            break
        oversized = materialize(
            buckets.groupBy("signature")
            .count()
            .filter(F.col("count") > max_bucket_size),
            "crowded",
        )
        if oversized.isEmpty():
            break
        small_buckets, small_bucket_probes = (
            df.join(oversized, "signature", "left_anti") for df in (buckets, probes)
        )
        edge_dfs.append(
            _verify_candidate_edges(small_buckets, small_bucket_probes, max_distance)
        )
        candidates = materialize(
            probes.join(oversized, "signature", "left_semi"), "crowds"
        )
    return reduce(
        DataFrame.union,
        edge_dfs,
        _verify_candidate_edges(buckets, probes, max_distance),
    )


def _split_segments(width: int, num_segments: int) -> Column:
    """Split the low ``width`` bits of ``rest`` into structs of ``number``, ``segment`` and the remaining ``rest``."""

    def extract_bits(low: int, high: int) -> str:
        return (
            f"shiftrightunsigned(shiftleft(rest, {FINGERPRINT_BITS - high}), {FINGERPRINT_BITS - high + low})"
            if low < high
            else "0L"
        )

    bounds = [width * i // num_segments for i in range(num_segments + 1)]
    struct_exprs = [
        f"struct({i} number, {extract_bits(low, high)} segment, {extract_bits(high, width)} << {low} | {extract_bits(0, low)} rest)"
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    return F.expr(f"array({', '.join(struct_exprs)})")


def _generate_signatures(segments: DataFrame, width: int) -> DataFrame:
    """Return a probe ``signature`` for each segment and for each variant with one set bit replaced by the wildcard."""
    wildcards = ", ".join(["0L", *(f"shiftleft(1L, {bit})" for bit in range(width))])
    variants = segments.selectExpr(
        "*", f"explode(array({wildcards})) AS wildcard"
    ).filter("segment & wildcard = wildcard")
    return variants.selectExpr(
        "fingerprint",
        "xxhash64(signature, number, segment ^ wildcard) AS signature",
        "rest",
    )


def _verify_candidate_edges(
    buckets: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges connecting each probe to the bucket members within ``max_distance`` of it.

    Each member is replaced by a representative (``hub``), found by pointer jumping along smallest near neighbours.
    The member's own probe connects it to that hub, so a dense group yields about one edge per probe, not all pairs.
    """

    def within_distance(left: str, right: str) -> str:
        return f"bit_count({left} ^ {right}) <= {max_distance}"

    min_neighbours = f"transform(residents, own -> array_min(filter(residents, other -> {within_distance('own', 'other')})))"
    pointer_jump = "transform(hubs, hub -> hubs[array_position(residents, hub) - 1])"
    members = buckets.groupBy("signature").agg(
        F.collect_list("fingerprint").alias("residents")
    )
    members = members.withColumn(
        "hub",
        F.expr(
            f"aggregate(sequence(1, 3), {min_neighbours}, (hubs, _) -> {pointer_jump})"
        ),
    )
    members = members.select(
        "signature",
        F.arrays_zip(F.col("residents").alias("own"), "hub").alias("roster"),
    )
    # Force a sort-merge join: the planner ignores the rows added by exploding variants and might broadcast them.
    candidates = probes.join(members.hint("merge"), "signature").filter(
        "size(roster) > 1 OR roster[0].own != fingerprint"
    )
    hubs = f"array_distinct(filter(roster, resident -> {within_distance('resident.own', 'fingerprint')}).hub)"
    return (
        candidates.selectExpr("fingerprint AS b", f"explode({hubs}) AS a")
        .filter("a != b")
        .select("a", "b")
    )
