"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import feeds, history
from hirelens.operators.skew import salted_left_join, with_group_totals
from hirelens.plans.maintenance import merge_staged_pairs, upsert_listings
from hirelens.plans.warehouse import load_warehouse
from hirelens.queries.catalog import QUERIES
from hirelens.queries.market import JOBS_ENRICHED_SQL
from hirelens.runtime import checkpoint, repartition_small_scan
from hirelens.sources.folders import TableFolder
from tests.support import assert_matches_sql, get_physical_plan

NARROW_QUERIES = [
    "annualize_salary",
    "categorize_title",
    "clean_text_fields",
    "filter_by_title",
    "infer_seniority",
    "normalize_salaries",
    "parse_locations",
    "parse_salary_text",
]
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith((".demand", ".market", ".pay"))
]


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"]
        for row in checkpoint(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_avoid_shuffles_and_python_udfs(spark, small, name):
    assert not re.search(
        "Exchange|Python", get_physical_plan(QUERIES[name](spark, small))
    )


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_use_equi_joins_and_prune_description_column(
    spark, small, as_on_a_cluster, name
):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert not re.search(r"Cartesian|NestedLoop|Python|percentile\(", plan)
    assert name == "jobs_enriched" or not re.search("ReadSchema.*description", plan)


def test_filters_are_pushed_down_to_scan(spark, small):
    assert "EqualTo(compensation_type,BASE_SALARY)" in get_physical_plan(
        QUERIES["backfill_salaries"](spark, small)
    )
    assert "IsNotNull(salary_avg)" in get_physical_plan(
        QUERIES["top_paying_skills"](spark, small)
    )


def test_descriptions_are_truncated_before_shuffle(spark, small, as_on_a_cluster):
    data = TableFolder(spark, small)
    plan = get_physical_plan(
        feeds.adapt_postings(data.read("postings"), data.read("posting_salaries"))
    )
    assert re.search(r"substr\w*\(description", plan).start() < plan.index(") Exchange")


@pytest.mark.parametrize(
    "name", ["match_skills", "whole_word_skill_audit", "truncation_skill_loss"]
)
def test_skill_matching_runs_one_udf_pass_on_pruned_columns(spark, small, name):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "ReadSchema: struct<src_ord:bigint,description:string>" in plan


def test_pages_are_parsed_once(spark, small):
    plan = get_physical_plan(
        feeds.extract_job_cards(TableFolder(spark, small).read("result_pages"))
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


def test_bucketed_warehouse_joins_without_shuffle(spark, small, tmp_path, configure):
    path = str(tmp_path / "it's a warehouse")
    load_warehouse(spark, small, path, buckets=4)
    assert_matches_sql(QUERIES["jobs_enriched"](spark, path), JOBS_ENRICHED_SQL, small)

    inserted_count = upsert_listings(spark, f"{small}/jobs_raw.parquet", path).figures[
        "inserted"
    ]
    merge_staged_pairs(spark, f"{small}/staged_job_skills.parquet", path)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    enriched_df = QUERIES["jobs_enriched"](spark, path)
    assert "Exchange" not in get_physical_plan(enriched_df)
    assert (
        enriched_df.count()
        == TableFolder(spark, small).read("fact_jobs").count() + inserted_count
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_scan_with_enough_splits_is_not_repartitioned(spark, tmp_path):
    spark.range(100, numPartitions=spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "parts")
    )
    for df in (spark.range(10**12), spark.read.parquet(str(tmp_path / "parts"))):
        assert repartition_small_scan(df, "id") is df


def test_hot_key_is_spread_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    totals_df = with_group_totals(
        skewed_df, "key", "id", {"size": F.count("*")}, rows_per_lane=100
    )
    keys_df = spark.range(-1, 30_000).selectExpr("id AS key", "id AS left_id")
    assert largest_partition_share(totals_df) < 0.2
    assert (
        largest_partition_share(
            salted_left_join(
                keys_df, skewed_df, "key", "left_id", "id", rows_per_lane=100
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_hot_or_null_left_join_key_is_spread_across_partitions(
    spark, as_on_a_cluster, hot_key
):
    left = spark.range(30_000).selectExpr(
        "id AS left_id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    right = spark.range(100).selectExpr("id AS right_id", "nullif(id, 0) AS key")
    assert (
        largest_partition_share(
            salted_left_join(
                left, right, "key", "left_id", "right_id", rows_per_lane=100
            )
        )
        < 0.2
    )


def test_multiple_hot_keys_are_spread_across_partitions_by_default(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "40"})
    df = spark.range(400_000).selectExpr("id", "id % 10 AS key")
    assert (
        largest_partition_share(
            with_group_totals(df, "key", "id", {"size": F.count("*")})
        )
        < 0.06
    )


def test_history_uses_distributed_row_numbering_only_for_hot_listings(
    spark, as_on_a_cluster, monkeypatch
):
    captured_dfs = []
    number_rows = history.number_rows
    monkeypatch.setattr(
        history,
        "number_rows",
        lambda df, *args: captured_dfs.append(df) or number_rows(df, *args),
    )
    raw_df = spark.range(6000).selectExpr(
        "id AS src_ord", "string(id * (id % 2)) AS url", "string(id) AS job_title"
    )
    versions_df = history.listing_history(
        schemas.conform_to_schema(
            raw_df, schemas.JOBS_RAW, optional=schemas.JOBS_RAW.names
        )
    )
    (hot_df,) = captured_dfs
    assert (
        hot_df.filter("url = '0'").count() == 3000
        and hot_df.filter("url != '0'").count() < 30
    )
    assert largest_partition_share(versions_df) < 0.2


def test_history_shuffles_unskewed_listings_once(spark):
    state = F.struct(*[F.col("id").alias(name) for name in history.STATE])
    df = spark.range(100).selectExpr(
        "id", "string(id % 9) AS url", "id AS src_ord", "date(NULL) AS date_posted"
    )
    assert (
        get_physical_plan(
            history._build_versions_windowed(df.withColumn("state", state))
        ).count(") Exchange")
        == 1
    )
