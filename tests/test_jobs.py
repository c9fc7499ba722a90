"""End-to-end tests for the batch jobs, from input paths to output paths."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelens import schemas
from hirelens.cli import COMMANDS, build_parser, main
from hirelens.operators.integrity import IntegrityError, check_integrity
from hirelens.plans import (
    export,
    ingest,
    maintenance,
    refresh,
    report,
    transform,
    warehouse,
)
from hirelens.queries import pay
from hirelens.queries.ingest import ADAPT_POSTINGS_SQL
from hirelens.queries.warehouse import FULL_MARKET_REFRESH_SQL
from hirelens.reports import demand
from hirelens.sources import tables
from hirelens.sources.folders import TableFolder
from tests import datasets
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    build_numbered_records,
    write_parquet_records,
    read_parquet_records,
    tuples,
)


def read_csv_records(path: Path) -> list[dict]:
    """Read a CSV file, or a directory's part files in name order, without Spark, as an external tool would."""
    records = []
    for part_file in [path] if path.is_file() else sorted(path.glob("*.csv")):
        with open(part_file, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_file_contents(directory: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.fixture
def loaded(spark, five_jobs, tmp_path) -> str:
    path = str(tmp_path / "warehouse")
    warehouse.load_warehouse(spark, five_jobs, path)
    return path


def test_ingest_overwrites_output_reports_metrics_and_supports_sampling(
    spark, awkward, tmp_path
):
    paths = (
        f"{awkward}/postings.parquet",
        str(tmp_path / "raw"),
        f"{awkward}/posting_salaries.parquet",
    )
    sample = tuples(ingest.ingest_postings(spark, *paths, limit=25).rows)
    result = ingest.ingest_postings(spark, *paths)
    listings = tuples(result.rows)
    assert_matches_sql(spark.read.parquet(paths[1]), ADAPT_POSTINGS_SQL, awkward)
    assert result.figures["listings_written"] == len(listings)
    assert (
        result.figures["postings_found"]
        == len({row[0] for row in listings})
        < len(listings)
    )
    assert len(set(sample)) == 25 and set(sample) <= set(listings)


def test_missing_salaries_table_is_ignored_but_missing_feed_raises(
    spark, small, tmp_path
):
    missing_path = str(tmp_path / "absent")
    output_path = str(tmp_path / "raw")
    result = ingest.ingest_postings(
        spark, f"{small}/postings.parquet", output_path, missing_path
    )
    assert tuples(result.rows.select("salary_ord").distinct()) == [(None,)]
    for job in (
        ingest.ingest_postings,
        ingest.ingest_survey,
        ingest.ingest_pages,
        transform.clean_listings,
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, missing_path, output_path)
    with pytest.raises(FileNotFoundError):
        ingest.ingest_feeds(
            spark, output_path, f"{small}/postings.parquet", survey_path=missing_path
        )
    assert result.rows.count() == result.figures["listings_written"]


def test_job_refuses_to_overwrite_its_input(spark, tmp_path):
    listings_path = write_parquet_records(
        tmp_path / "raw" / "listings.parquet", schemas.JOBS_RAW, [{"src_ord": 1}]
    )
    with pytest.raises(ValueError, match="overlaps"):
        transform.clean_listings(spark, listings_path, str(tmp_path / "raw"))
    assert Path(listings_path).exists()


@pytest.mark.parametrize("output", ["notes", "notes/ideas.txt"])
def test_job_refuses_to_overwrite_unmanaged_files(spark, tmp_path, output):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "ideas.txt").write_text("keep")
    with pytest.raises(ValueError, match="no job wrote"):
        ingest.generate_listings(spark, str(tmp_path / output))
    assert (tmp_path / "notes" / "ideas.txt").read_text() == "keep"


def test_csv_feeds_are_ingested_in_order_and_cleaned_into_jobs(
    spark, small, tmp_path, as_on_a_cluster
):
    for name in ("postings", "posting_salaries", "salary_survey"):
        pq.read_table(f"{small}/{name}.parquet").to_pandas().iloc[:, 1:].to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    feed_paths = [
        str(tmp_path / f"{name}.csv")
        for name in ("postings", "posting_salaries", "salary_survey")
    ]
    ingest_result = ingest.ingest_feeds(spark, str(tmp_path / "raw"), *feed_paths)

    records = read_csv_records(tmp_path / "raw")
    survey_count = len(read_parquet_records(small, "salary_survey"))
    assert [int(record["row_no"]) for record in records] == list(
        range(1, ingest_result.figures["listings_written"] + 1)
    )
    sources = [record["source"] for record in records]
    assert (
        sources
        == ["postings_feed"] * (len(records) - survey_count)
        + ["salary_survey"] * survey_count
    )
    assert ingest_result.figures["with_salary"] == sum(
        record["salary_min"] != "" for record in records
    )
    assert (
        dict(tuples(ingest_result.tables["rows_per_source"], "source", "row_count"))[
            "salary_survey"
        ]
        == survey_count
    )

    clean_result = transform.clean_listings(
        spark, str(tmp_path / "raw"), str(tmp_path / "jobs")
    )
    assert (
        clean_result.figures["repeats_removed"]
        == len(records) - clean_result.rows.count()
        > 0
    )
    assert clean_result.rows.where("job_id = 1").first().url == records[0]["url"]
    label_totals_df = (
        clean_result.tables["jobs_per_label"].groupBy("column_name").sum("row_count")
    )
    assert dict(tuples(label_totals_df)) == dict.fromkeys(
        ["job_category", "city", "seniority"], clean_result.figures["jobs"]
    )


@pytest.mark.parametrize("numbered_feed", [True, False])
def test_csv_ingest_materializes_only_data_roles(
    spark, tmp_path, monkeypatch, numbered_feed
):
    titles = ["Chef", "Data Analyst", "Welder", "Welder", "Data Engineer"]
    postings = [
        row | {"description": "x" * 3000}
        for row in build_numbered_records("src_ord", "title", titles)
    ]
    feed_pdf = create_arrow_table(schemas.POSTINGS, postings).to_pandas()
    (feed_pdf if numbered_feed else feed_pdf.drop(columns="src_ord")).to_csv(
        tmp_path / "feed.csv", index=False
    )
    materialized_dfs = []
    original_materialize = tables.materialize
    monkeypatch.setattr(
        tables,
        "materialize",
        lambda df, purpose: materialized_dfs.append(df)
        or original_materialize(df, purpose),
    )
    result = ingest.ingest_postings(
        spark, str(tmp_path / "feed.csv"), str(tmp_path / "raw")
    )
    assert_same_rows(
        result.rows.select("src_ord", "job_title"),
        [(2, "Data Analyst"), (5, "Data Engineer")],
    )
    (materialized_text,) = map(str, map(tuples, materialized_dfs))
    assert "Data Analyst" in materialized_text and not any(
        text in materialized_text for text in ("Chef", "Welder", "x" * 2001)
    )


def test_trace_reports_row_counts_per_stage(spark, awkward, tmp_path):
    feed_path = f"{awkward}/postings.parquet"
    salaries_path = f"{awkward}/posting_salaries.parquet"
    ingest_metrics = ingest.ingest_postings(
        spark, feed_path, str(tmp_path / "raw"), salaries_path
    ).figures
    assert ingest.trace_feed(
        spark, feed_path, str(tmp_path / "trace"), salaries_path
    ).figures == {
        "postings": 200,
        "data_roles": ingest_metrics["postings_found"],
        "raw_listings": ingest_metrics["listings_written"],
        "cleaned_jobs": transform.clean_listings(
            spark, str(tmp_path / "raw"), str(tmp_path / "jobs")
        ).figures["jobs"],
    }


def test_ingest_feeds_accepts_single_feed(spark, small, tmp_path):
    result = ingest.ingest_feeds(
        spark, str(tmp_path), survey_path=f"{small}/salary_survey.parquet"
    )
    assert tuples(result.tables["rows_per_source"], "source") == [("salary_survey",)]


def test_build_star_is_idempotent_and_produces_valid_tables(spark, small, tmp_path):
    def build_and_collect() -> list[list[tuple]]:
        transform.build_star(
            spark,
            f"{small}/jobs_raw.parquet",
            str(tmp_path),
            f"{small}/skill_keywords.parquet",
        )
        return [tuples(table) for table in TableFolder(spark, tmp_path).star()]

    first_run = build_and_collect()
    for before, after in zip(first_run, build_and_collect()):
        assert_same_rows(after, before)
    jobs, skills, job_skills = first_run
    assert sorted(job[0] for job in jobs) == list(range(1, len(jobs) + 1))
    assert (
        {pair[1] for pair in job_skills}
        == {skill[0] for skill in skills}
        == set(range(1, len(skills) + 1))
    )
    assert (
        check_integrity(TableFolder(spark, tmp_path).star())
        .where("violations > 0")
        .isEmpty()
    )


def test_load_replaces_tables_and_is_readable_from_new_session(
    spark, small, five_jobs, loaded
):
    warehouse.load_warehouse(spark, small, loaded)
    result = warehouse.load_warehouse(spark, five_jobs, loaded)
    assert tuples(result.tables["top_cities"], "city") == [
        ("Dublin",),
        ("Cork",),
        ("Other",),
    ]

    new_session = spark.newSession()
    warehouse.open_warehouse(new_session, loaded)
    assert tuples(new_session.sql("SELECT count(*) FROM fact_jobs")) == [(5,)]
    assert tuples(
        new_session.sql("SELECT job_count FROM v_skill_demand WHERE skill_name = 'sql'")
    ) == [(3,)]


def test_load_rejects_key_violations_and_leaves_warehouse_unchanged(
    spark, loaded, tmp_path
):
    records = datasets.build_five_job_tables()
    records["fact_jobs"] += [{"job_id": 1}, {}]
    records["dim_skills"] += [{"skill_name": "nameless"}]
    records["job_skills"] += [
        {"job_id": 9, "skill_id": 99},
        {"job_id": 1},
        {"job_id": 1, "skill_id": 1},
    ]
    invalid_path = datasets.write(tmp_path / "broken", records)
    files_before = read_file_contents(loaded)
    with pytest.raises(IntegrityError) as exc_info:
        warehouse.load_warehouse(spark, invalid_path, loaded)
    assert exc_info.value.violations == {
        "fact_jobs": 3,
        "dim_skills": 1,
        "job_skills": 4,
    }
    assert read_file_contents(loaded) == files_before
    violations_by_check = dict(
        tuples(check_integrity(TableFolder(spark, invalid_path).star()))
    )
    assert (
        violations_by_check.pop("skill_repeated_key") == 0
        and list(violations_by_check.values()) == [1] * 7
    )


def test_cast_errors_are_reported_and_fail_strict_load(spark, loaded, tmp_path):
    # Synthetic invalid values.
    jobs = [
        {"job_id": "1", "date_posted": "2025-02-30", "salary_avg": "1e15"},
        {"job_id": "2.0", "salary_avg": "NaN"},
    ]
    string_schema = schemas.build_schema(
        **dict.fromkeys(schemas.FACT_JOBS.names, schemas.TEXT)
    )
    source_path = datasets.write(tmp_path / "source", {})
    files_before = read_file_contents(loaded)
    write_parquet_records(
        Path(source_path, "fact_jobs.parquet"),
        string_schema,
        [*jobs, {"job_id": "2.5"}, {"job_id": "x"}, {"job_id": "9" * 20}],
    )
    rejected_result = warehouse.load_warehouse(spark, source_path, loaded, strict=True)
    assert rejected_result.refused and read_file_contents(loaded) == files_before
    assert_same_rows(
        rejected_result.rows.select("row_id", "column_name", "reason"),
        [(1, "date_posted", "not_a_date"), (1, "salary_avg", "too_large")]
        + [
            (None, "job_id", reason)
            for reason in ("not_whole", "not_a_number", "too_large")
        ],
    )
    write_parquet_records(Path(source_path, "fact_jobs.parquet"), string_schema, jobs)
    assert warehouse.load_warehouse(spark, source_path, loaded).figures == {
        "faulty_values": 2
    }
    assert TableFolder(spark, loaded).read("fact_jobs").count() == 2


def test_typed_load_requires_every_salary_to_cast_to_decimal(spark, tmp_path):
    def load_salaries(*salaries: str | None):
        listings_path = write_parquet_records(
            tmp_path / "raw.parquet",
            schemas.JOBS_RAW,
            build_numbered_records("src_ord", "salary_max", salaries),
        )
        return warehouse.load_typed_listings(
            spark, listings_path, str(tmp_path / "typed")
        )

    valid_cases = {
        "999999999999999.9994": "999999999999999.999",
        "\t-1.0005 ": "-1.001",
        "0e99": "0",
        "1e-999999999": "0",
    }
    assert load_salaries(*valid_cases, "N/A", "", None).rows.isEmpty()
    rejected_result = load_salaries("1", "999999999999999.9995", "1e999", " ")
    assert_same_rows(
        rejected_result.rows.select("src_ord", "reason", "fault_count"),
        [(2, "too_large", 3), (3, "not_a_number", 3), (4, "not_a_number", 3)],
    )
    typed_df = spark.read.parquet(str(tmp_path / "typed")).orderBy("src_ord")
    assert tuples(typed_df, "salary_max") == [
        *zip(map(Decimal, valid_cases.values())),
        (None,),
        (None,),
        (None,),
    ]


def test_csv_exports_preserve_text_for_external_readers(spark, awkward, tmp_path):
    files_before = read_file_contents(awkward)
    for _ in range(2):
        export.export_bi_tables(
            spark, awkward, str(tmp_path), f"{awkward}/profile_skills.parquet"
        )
    records = read_csv_records(tmp_path / "fact_jobs")
    assert list(records[0]) == [
        *schemas.FACT_JOBS.names,
        "has_salary",
        "salary_avg_filled",
        "skill_count",
    ]
    assert_same_rows(
        [tuple(record.values())[:16] for record in records],
        [
            tuple("" if value is None else str(value) for value in job.values())
            for job in read_parquet_records(awkward, "fact_jobs")
        ],
    )
    assert all(
        (tmp_path / name).is_file()
        for name in ("dim_skills.csv", "summary_stats.csv", "skill_fit.csv")
    )
    for name in ("dim_skills.csv", "skill_fit.csv"):
        counts = [
            int(record["job_count"]) for record in read_csv_records(tmp_path / name)
        ]
        assert counts and counts == sorted(counts, reverse=True)
    assert read_file_contents(awkward) == files_before


def test_exports_can_be_loaded_as_warehouse(spark, five_jobs, loaded, tmp_path):
    export.export_bi_tables(spark, loaded, str(tmp_path / "exports"))
    warehouse.load_warehouse(spark, str(tmp_path / "exports"), str(tmp_path / "copy"))
    original_star, reloaded_star = (
        TableFolder(spark, path).star() for path in (five_jobs, tmp_path / "copy")
    )
    assert_same_rows(
        demand.job_skill_details(reloaded_star), demand.job_skill_details(original_star)
    )


def test_report_writes_all_sections(spark, loaded, tmp_path):
    files_before = read_file_contents(loaded)
    result = report.write_market_report(spark, loaded, str(tmp_path / "report"))
    assert {path.name for path in (tmp_path / "report").iterdir()} == {
        "market",
        "skills",
        "pay",
        "companies",
        "fit",
        "findings",
    }
    assert (
        spark.read.parquet(str(tmp_path / "report/skills/cooccurrence")).count() == 64
    )
    assert ("top_skill", 1, "sql", 60.0) in tuples(result.rows)
    assert read_file_contents(loaded) == files_before


def test_report_pay_tables_from_shared_counts_match_reference_sql(
    spark, awkward, tmp_path
):
    report.write_market_report(spark, awkward, str(tmp_path))
    for table, sql in (
        ("summary", pay.SALARY_SUMMARY_SQL),
        ("box_by_category", pay.SALARY_BOX_BY_CATEGORY_SQL),
        ("by_seniority", pay.SALARY_DISTRIBUTION_BY_SENIORITY_SQL),
    ):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "pay" / table)), sql, awkward
        )


def test_upsert_tags_batch_in_same_version_and_is_idempotent(spark, awkward, loaded):
    def run_upsert():
        dictionary_path = f"{awkward}/skill_keywords.parquet"
        return maintenance.upsert_listings(
            spark,
            f"{awkward}/jobs_raw.parquet",
            loaded,
            dictionary_path=dictionary_path,
        )

    folder = TableFolder(spark, loaded)
    first_metrics = run_upsert().figures
    first_star = folder.star()
    assert [list(folder.history(name)) for name in schemas.STAR_TABLES] == [[1, 2]] * 3
    assert first_metrics["skills_added"] == first_star.skills.count() - 8 > 0
    assert (
        first_star.pairs.where("job_id <= 5").count() == 11 < first_star.pairs.count()
    )
    assert run_upsert().figures == {
        "kept": 5,
        "updated": first_metrics["inserted"],
        "inserted": 0,
        "skills_added": 0,
    }
    for after_df, before_df in zip(folder.star(), first_star):
        assert_same_rows(after_df, before_df)


def test_batch_refresh_to_new_path_writes_full_warehouse_and_exports(
    spark, loaded, tmp_path
):
    batch_path = write_parquet_records(
        tmp_path / "batch.parquet",
        schemas.JOBS_RAW,
        [{"src_ord": 1, "job_title": "SQL and Docker"}],
    )
    files_before = read_file_contents(loaded)
    output_path = str(tmp_path / "copy")
    result = refresh.refresh_from_batch(
        spark, batch_path, loaded, str(tmp_path / "exports"), output_path=output_path
    )
    assert result.figures == {"kept": 5, "updated": 0, "inserted": 1, "skills_added": 1}
    assert_same_rows(
        result.rows.where("job_id = 6").select("skill_id", "skill_name"),
        [(1, "sql"), (9, "docker")],
    )
    assert tuples(
        warehouse.open_warehouse(spark, output_path)["v_skill_demand"],
        "skill_name",
        "job_count",
    )[0] == ("sql", 4)
    assert len(read_csv_records(tmp_path / "exports" / "skill_fit.csv")) == 9
    assert read_file_contents(loaded) == files_before


def test_upsert_failing_integrity_check_leaves_warehouse_unchanged(
    spark, awkward, loaded, monkeypatch
):
    orphans_df = spark.sql("SELECT 404L AS job_id, 404L AS skill_id")
    monkeypatch.setattr(
        maintenance.merging,
        "tag_upserted",
        lambda star, *_: (star.skills.limit(0), orphans_df),
    )
    with pytest.raises(IntegrityError):
        maintenance.upsert_listings(spark, f"{awkward}/jobs_raw.parquet", loaded)
    assert [table.count() for table in TableFolder(spark, loaded).star()] == [5, 8, 11]


def test_staged_pairs_are_merged_once_or_stay_quarantined(spark, loaded, tmp_path):
    pairs = [(5, 1), (5, 1), (1, 1), (9, 99), (1, 99), (None, 1)]
    staged_path = write_parquet_records(
        tmp_path / "staged.parquet",
        schemas.JOB_SKILLS,
        [dict(zip(schemas.JOB_SKILLS.names, p)) for p in pairs],
    )
    assert [
        maintenance.merge_staged_pairs(spark, staged_path, loaded).figures["inserted"]
        for _ in range(2)
    ] == [1, 0]
    maintenance.merge_staged_pairs(
        spark,
        write_parquet_records(tmp_path / "none.parquet", schemas.JOB_SKILLS, []),
        loaded,
    )
    folder = TableFolder(spark, loaded)
    assert folder.read("job_skills").count() == 12
    assert_same_rows(
        spark.read.parquet(folder.locate("quarantine")).drop("copies"),
        [(9, 99, "unknown_job"), (1, 99, "unknown_skill"), (None, 1, "null_key")],
    )


def test_retagging_preserves_skill_ids_and_is_idempotent(spark, loaded, tmp_path):
    (tmp_path / "skills.json").write_text('{"New": ["report", "sql"]}')
    run_metrics = [
        maintenance.retag_skills(spark, loaded, str(tmp_path / "skills.json")).figures
        for _ in range(2)
    ]
    assert run_metrics == [{"added": 1, "removed": 8}, {"added": 0, "removed": 0}]
    star = TableFolder(spark, loaded).star()
    assert {(1, "sql", "New"), (2, "excel", "Tools"), (9, "report", "New")} <= set(
        tuples(star.skills)
    )
    assert_same_rows(star.pairs, [(1, 1), (2, 1), (3, 1), (2, 9)])


def test_interrupted_refresh_resumes_after_last_completed_stage(
    spark, small, tmp_path, monkeypatch
):
    def run_refresh(**options):
        input_paths = [
            f"{small}/{name}.parquet"
            for name in ("posting_salaries", "skill_keywords", "profile_skills")
        ]
        return refresh.refresh_market(
            spark, f"{small}/postings.parquet", str(tmp_path), *input_paths, **options
        )

    def raise_interrupted(*args):
        raise InterruptedError

    run_refresh(stage="ingest")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "load_warehouse", raise_interrupted)
        run_refresh(resume=True)
    completed_stage_files = read_file_contents(
        tmp_path / "raw_listings"
    ) | read_file_contents(tmp_path / "star")
    assert_matches_sql(run_refresh(resume=True).rows, FULL_MARKET_REFRESH_SQL, small)
    assert (
        read_file_contents(tmp_path / "raw_listings")
        | read_file_contents(tmp_path / "star")
        == completed_stage_files
    )

    run_refresh(stage="tag")
    assert_matches_sql(run_refresh(resume=True).rows, FULL_MARKET_REFRESH_SQL, small)
    assert len(TableFolder(spark, tmp_path / "warehouse").history("job_skills")) == 2


def test_resume_reingests_replaced_feed(spark, tmp_path):
    def write_feed(description: str) -> str:
        postings = [{"src_ord": 1, "title": "Data Analyst", "description": description}]
        return write_parquet_records(
            tmp_path / "feed.parquet", schemas.POSTINGS, postings
        )

    refresh.refresh_market(
        spark, write_feed("python"), str(tmp_path / "work"), stage="ingest"
    )
    result = refresh.refresh_market(
        spark, write_feed("docker"), str(tmp_path / "work"), resume=True
    )
    assert tuples(result.rows, "skill_name") == [("docker",)]


def test_sql_query_writes_full_result(spark, small, tmp_path):
    result = warehouse.query_warehouse(
        spark, small, "SELECT description FROM fact_jobs", str(tmp_path)
    )
    expected = [
        (job["description"],) for job in read_parquet_records(small, "fact_jobs")
    ]
    assert result.figures == {"rows_written": len(expected)}
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_cli_runs_end_to_end(spark, tmp_path, capsys):
    raw_path, star_path, warehouse_path = (
        str(tmp_path / name) for name in ("raw", "star", "warehouse")
    )
    main(["generate", raw_path, "--size", "60"])
    main(["build-star", raw_path, star_path, "--whole-word"])
    main(["load", star_path, warehouse_path])
    main(["describe", warehouse_path])
    main(["sql", warehouse_path, "SELECT max(source) AS origin FROM fact_jobs"])
    main(
        ["query", "top_skills", warehouse_path, "--output-path", str(tmp_path / "top")]
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "listings written: 60",
            "v_skill_demand",
            "preview",
            "|sample|",
            "rows written: 20",
        )
    )


def test_cli_reports_errors_and_lists_commands_in_help(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["clean", str(tmp_path / "absent"), str(tmp_path / "jobs")])
    assert "No data found" in capsys.readouterr().err
    assert all(command in build_parser().format_help() for command in COMMANDS)
