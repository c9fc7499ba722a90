"""Clustering of listings that represent the same vacancy across reposts and edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import clean_string
from hirelens.operators.graphs import EDGES_PER_SLICE, connected_components
from hirelens.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    salted_left_join,
    with_group_totals,
)
from hirelens.runtime import checkpoint
from hirelens.schemas import LISTING_KEY


def cluster_reposts(
    listings: DataFrame,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return each listing's ``src_ord``, ``cluster_id`` (the cluster's minimum ``src_ord``) and ``cluster_size``.

    Reposts share a title, company and location, and edits share a url. A cluster is a connected component
    of these links. There is no pairwise self-join: each listing maps to a representative, the first listing
    with its key, and edges link only representatives, each to the lowest one for the same url.
    """
    key = F.struct(*[clean_string(name).alias(name) for name in LISTING_KEY])
    keyed = listings.select("src_ord", "url", key.alias("key"))
    with_representative = with_group_totals(
        keyed, "key", "src_ord", {"a": F.min("src_ord")}, rows_per_lane
    )
    with_representative = checkpoint(with_representative.drop("key"))

    edges = with_group_totals(
        with_representative.filter("url != ''"),
        "url",
        "src_ord",
        {"b": F.min("a")},
        rows_per_lane,
    )
    components = connected_components(edges, edges_per_slice).withColumnRenamed(
        "node", "a"
    )
    members = salted_left_join(
        with_representative,
        components,
        "a",
        left_id="src_ord",
        rows_per_lane=rows_per_lane,
    )
    members = members.select("src_ord", F.coalesce("component", "a").alias("component"))

    cluster_aggs = {"cluster_id": F.min("src_ord"), "cluster_size": F.count("*")}
    clusters = with_group_totals(
        checkpoint(members), "component", "src_ord", cluster_aggs, rows_per_lane
    )
    return clusters.select("src_ord", *cluster_aggs)
