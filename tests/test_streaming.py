"""Check that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import os
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import cleaning, feeds, tagging
from hirelens.runtime import create_local_df
from hirelens.sources import files
from hirelens.sources.csv_files import write_csv
from hirelens.sources.folders import TableFolder
from hirelens.streaming.jobs import follow_arrivals
from hirelens.streaming.tables import LATEST_SNAPSHOT_FILE, UpsertTable
from hirelens.streaming.trackers import DailyPostingsTable, RawListingsTable
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_parquet_records,
    read_parquet_records,
    tuples,
)


def group_by_key(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows if isinstance(rows, list) else rows.toArrow().to_pylist():
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def span(rows: list[dict], column: str) -> tuple:
    values = [row[column] for row in rows if row[column] is not None]
    return min(values, default=None), max(values, default=None)


def raw_listings(data: TableFolder):
    return tuples(
        feeds.adapt_postings(data.read("postings"), data.read("posting_salaries"))
    )


def current_listings(data: TableFolder):
    for key, rows in group_by_key(
        cleaning.clean_text_fields(data.read("jobs_raw")), *schemas.LISTING_KEY
    ).items():
        first = min(rows, key=lambda row: row["src_ord"])
        yield first["src_ord"], *key, first["url"], first["source"], len(rows), *span(
            rows, "date_posted"
        )


def skill_demand(data: TableFolder):
    matches = tuples(
        tagging.match_skills(data.read("postings"), data.read("skill_keywords"))
    )
    counts = Counter(
        skill for _, names, categories in matches for skill in zip(names, categories)
    )
    return [
        (*skill, count, 100 * count / len(matches)) for skill, count in counts.items()
    ]


def daily_postings(data: TableFolder):
    postings = (
        cleaning.categorize_title(data.read("postings"), title="title")
        .toArrow()
        .to_pylist()
    )
    dated_postings = [
        row | {"day": date(1970, 1, 1) + timedelta(milliseconds=row["listed_time"])}
        for row in postings
        if row["listed_time"] is not None and abs(row["listed_time"]) < 9.2e12
    ]
    for key, rows in group_by_key(dated_postings, "day", "job_category").items():
        yield *key, len(rows), len({row["job_id"] for row in rows} - {None})


def card_sightings(data: TableFolder):
    min_timestamp = datetime(1, 1, 1, tzinfo=UTC)
    cards = feeds.extract_job_cards(data.read("result_pages")).where("url IS NOT NULL")
    for key, rows in group_by_key(cards, "url").items():
        latest = max(
            rows,
            key=lambda row: (
                row["fetched_at"] or min_timestamp,
                row["page_id"],
                row["card_no"],
            ),
        )
        yield *key, len(rows), len({row["page_id"] for row in rows}), *span(
            rows, "fetched_at"
        ), latest["job_title"]


STREAMS = {
    "raw-listings": ("postings", raw_listings),
    "current-listings": ("jobs_raw", current_listings),
    "skill-demand": ("postings", skill_demand),
    "daily-postings": ("postings", daily_postings),
    "card-sightings": ("result_pages", card_sightings),
}


@pytest.mark.parametrize("table", STREAMS)
def test_restart_processes_input_exactly_once_regardless_of_file_age(
    spark, awkward, tmp_path, table
):
    source, compute_expected = STREAMS[table]
    records = read_parquet_records(awkward, source)
    (tmp_path / "in").mkdir()

    def ingest_parts(*parts: int, days_old: int = 0):
        for part in parts:
            path = write_parquet_records(
                tmp_path / "in" / f"{part}.parquet",
                schemas.TABLES[source],
                records[part::3],
            )
            os.utime(path, ((datetime.now(UTC) - timedelta(days_old)).timestamp(),) * 2)
        lookup_paths = (
            f"{awkward}/posting_salaries.parquet",
            f"{awkward}/skill_keywords.parquet",
        )
        io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
        return follow_arrivals(
            spark, table, *io_dirs, *lookup_paths, files_per_batch=1
        ).rows

    assert ingest_parts().isEmpty()
    ingest_parts(2, 0)
    # Simulate a crash after the second batch was written but before Spark committed it to the checkpoint.
    for commit_file in (tmp_path / "out" / "_checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    assert_same_rows(
        ingest_parts(1, days_old=30), compute_expected(TableFolder(spark, awkward))
    )


def test_ingests_csv_files_and_quarantines_undated_rows(spark, tmp_path):
    postings = [
        {"job_id": "1", "title": "a\n,b", "listed_time": time}
        for time in (0.0, 5.0, float("nan"))
    ]
    write_csv(create_df(spark, schemas.POSTINGS, postings), str(tmp_path / "in"))
    result = follow_arrivals(
        spark,
        "daily-postings",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        file_format="csv",
    )
    assert tuples(result.rows) == [(date(1970, 1, 1), "Other", 2, 1)]
    assert tuples(DailyPostingsTable(spark, str(tmp_path / "out")).set_aside()) == [
        ("Other", "1", 1)
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    def write_input_csv(
        filename: str, title: str, columns: list[str], line_terminator: str
    ) -> None:
        feed = create_arrow_table(
            schemas.POSTINGS,
            [{"src_ord": -len(filename), "title": title, "location": "Cork"}] * 2,
        )
        feed.to_pandas()[columns].to_csv(
            tmp_path / "in" / filename, index=False, lineterminator=line_terminator
        )

    def run_stream():
        return follow_arrivals(
            spark,
            "raw-listings",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            file_format="csv",
        ).rows

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.csv").touch()
    column_names = schemas.POSTINGS.names
    write_input_csv("100% [new].csv", "Data reversed", column_names[::-1], "\r\n")
    write_input_csv("b.csv", "Data unnumbered", column_names[1:], "\n")
    write_input_csv("c.csv", "Data both", column_names[:0:-1], "\r\n")
    run_stream()
    write_input_csv("a.csv", "Data later", column_names[1:], "\n")
    rows = sorted(tuples(run_stream(), "src_ord", "job_title", "location"))
    arrival_order = ("reversed", "unnumbered", "both", "later")
    assert [row[1:] for row in rows] == [
        (f"Data {name}", "Cork") for name in arrival_order for _ in range(2)
    ]
    assert len({row[0] for row in rows[2:]}) == 6


def test_large_lookup_table_is_bucketed_once_and_matches_batch_result(
    spark, awkward, tmp_path, as_on_a_cluster
):
    data = TableFolder(spark, awkward)
    sink = RawListingsTable(spark, str(tmp_path), data.read("posting_salaries"))
    sink.update(data.read("postings"), 0)
    assert_same_rows(sink.read(), raw_listings(data))
    assert (
        get_physical_plan(
            feeds.adapt_postings(data.read("postings"), sink.salaries)
        ).count(") Exchange")
        == 1
    )


def test_batch_reads_only_its_key_range_from_large_lookup_table(
    spark, medium, tmp_path, as_on_a_cluster
):
    data = TableFolder(spark, medium)
    postings = data.read("postings")
    sink = RawListingsTable(spark, str(tmp_path), data.read("posting_salaries"))
    job_ids = sorted(job_id for (job_id,) in tuples(sink.salaries, "job_id"))
    in_lower_half = postings.job_id < job_ids[len(job_ids) // 2]
    for batch_id, predicate in enumerate(
        (in_lower_half, ~in_lower_half, in_lower_half.isNull())
    ):
        sink.update(postings.where(predicate), batch_id)
    assert_same_rows(sink.read(), raw_listings(data))
    pruned_salaries = sink.salaries_near(postings.where(in_lower_half))
    assert 0 < pruned_salaries.count() <= len(job_ids) / 2
    plan = get_physical_plan(
        feeds.adapt_postings(postings.where(in_lower_half), pruned_salaries)
    )
    assert "LessThanOrEqual(job_id" in plan and plan.count(") Exchange") == 1


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator counting the rows read from it across all Spark jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_row_udf()), counter


def create_feed_with_ids(spark, posting_id_expr: str, salary_id_expr: str):
    """Create 4,000 data job postings and 2,000 base salaries, with job IDs from SQL expressions over row index ``id``."""
    postings = spark.range(4000).selectExpr(
        "id AS src_ord", f"string({posting_id_expr}) AS job_id", "'Data' AS title"
    )
    salaries = spark.range(2000).selectExpr(
        "id AS salary_ord",
        f"string({salary_id_expr}) AS job_id",
        "'BASE_SALARY' AS compensation_type",
    )
    tables = (postings, schemas.POSTINGS), (salaries, schemas.POSTING_SALARIES)
    return [
        schemas.conform_to_schema(df, schema, optional=schema.names)
        for df, schema in tables
    ]


@pytest.mark.parametrize(
    "posting_id, side_passes",
    [("nullif(id, 9)", 1), ("if(id % 5 = 0, 5, nullif(id, 9))", 3)],
)
def test_batch_is_scanned_twice_and_lookup_table_is_rescanned_only_for_hot_keys(
    spark, tmp_path, as_on_a_cluster, posting_id, side_passes
):
    postings, salaries = create_feed_with_ids(spark, posting_id, "id")
    sink = RawListingsTable(spark, str(tmp_path), salaries)
    batch_df, postings_read = with_read_counter(postings)
    sink.salaries, salaries_read = with_read_counter(sink.salaries)
    sink.update(batch_df, 0)
    assert (postings_read.value, salaries_read.value) == (2 * 4000, side_passes * 2000)


@pytest.mark.parametrize(
    "posting_id, salary_id",
    [
        ("NULL", "id"),
        ("if(id % 2 = 0, NULL, id div 4)", "nullif(id div 2, 7)"),
        (
            "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id) END",
            "if(id < 2, '', string(id))",
        ),
        ("if(id % 2 = 0, NULL, id)", "1"),
    ],
    ids=[
        "no ids",
        "missing and repeated ids",
        "hot empty id",
        "hot id in the side table",
    ],
)
def test_null_duplicate_and_hot_job_ids_join_correctly_without_skew(
    spark, tmp_path, as_on_a_cluster, posting_id, salary_id
):
    postings, salaries = create_feed_with_ids(spark, posting_id, salary_id)
    sink = RawListingsTable(spark, str(tmp_path), salaries)
    sink.update(postings, 0)
    sink.update(postings.limit(0), 1)
    url = F.concat(F.lit(feeds.FEED_URL), "job_id")
    expected = postings.join(salaries, "job_id", "left").select(
        "src_ord", "salary_ord", url
    )
    assert_same_rows(sink.read().select("src_ord", "salary_ord", "url"), expected)
    rows_per_file = Counter(tuples(sink.read().select(F.input_file_name())))
    assert max(rows_per_file.values()) < 0.3 * rows_per_file.total()


def test_snapshot_compaction_preserves_rows(spark, tmp_path):
    schema = schemas.build_schema(name=schemas.TEXT, total=schemas.LONG)
    table = UpsertTable(
        spark, str(tmp_path), schema, ["name"], {"total": "sum"}, min_changes_to_fold=2
    )
    expected = Counter()
    for batch_id in range(7):
        names = [None, "hot", "hot", f"new {batch_id}"]
        expected.update(names)
        for _ in range(2):
            table.upsert(
                create_local_df(spark, [(name, 1) for name in names], schema), batch_id
            )
        assert_same_rows(table.read(), expected.items())
    assert len(table.superseded()) == 5
    assert not any(
        path.split(":")[-1] in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )
    # Simulate a crash while writing the latest-snapshot pointer file.
    files.write_metadata_file(spark, str(tmp_path / LATEST_SNAPSHOT_FILE), "")
    assert_same_rows(table.read(), expected.items())
