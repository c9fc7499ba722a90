"""Tests that sketches stay within their error bounds and models beat a naive baseline on held-out jobs."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.models.categories import predict_job_category
from hirelens.models.families import cluster_jobs_by_skills
from hirelens.models.keywords import suggest_skill_keywords
from hirelens.models.salaries import predict_salaries, estimate_skill_pay_effects
from hirelens.queries import ingest
from hirelens.sources.dictionary import build_skill_dictionary
from hirelens.sources.folders import TableFolder
from tests.support import (
    assert_same_rows,
    create_df,
    build_numbered_records,
    read_parquet_records,
    tuples,
)


def test_sampled_postings_are_unchanged_and_representative(spark, medium):
    columns = ("src_ord", "job_id", "title", "company_name")
    postings = sorted(
        tuple(row[name] for name in columns)
        for row in read_parquet_records(medium, "postings")
    )
    sample = set(tuples(ingest.sample_exact(spark, medium)))
    assert len(sample) == 2000 and sample <= set(postings)
    assert len(sample & set(postings[: len(postings) // 2])) / 2000 == pytest.approx(
        0.5, abs=0.06
    )


def assert_frequent_companies(rows: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, total_rows in rows:
        assert (
            exact_counts[name] >= 0.004 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
            and total_rows == total
        )


@pytest.mark.parametrize("keep", ["job_id = 1", "job_id = 2", "job_id > 2"])
def test_models_handle_minimal_training_data(spark, five_jobs, keep):
    star = TableFolder(spark, five_jobs).star()
    star = star._replace(jobs=star.jobs.where(keep))
    assert all(
        salary > 0 for (salary,) in tuples(predict_salaries(star), "predicted_salary")
    )
    assert all(
        category.startswith("Data")
        for (category,) in tuples(predict_job_category(star), "predicted_category")
    )


def overwrite_test_split_column(
    star: schemas.StarSchema, column: str, value
) -> schemas.StarSchema:
    return star._replace(
        jobs=star.jobs.withColumn(
            column, F.when(F.col("job_id") % 5 == 0, value).otherwise(F.col(column))
        )
    )


def test_salary_predictions_beat_median_baseline_without_target_leakage(spark, medium):
    star = TableFolder(spark, medium).star()
    predictions_df = predict_salaries(star)
    jobs_pdf = predictions_df.toPandas().astype({"salary_avg": float})
    test_pdf = jobs_pdf.query("split == 'test'")
    baseline = jobs_pdf.query("split == 'train'").salary_avg.median()
    assert (test_pdf.predicted_salary - test_pdf.salary_avg).abs().median() <= 0.75 * (
        baseline - test_pdf.salary_avg
    ).abs().median()

    perturbed_df = predict_salaries(
        overwrite_test_split_column(star, "salary_avg", F.col("salary_avg") * 3)
    )
    assert_same_rows(
        perturbed_df.select("job_id", "predicted_salary"),
        predictions_df.select("job_id", "predicted_salary"),
    )


def test_skill_pay_effect_controls_for_job_category(spark):
    skill_names = ["valued", "only common among engineers", "unused"]
    jobs = [
        {"job_id": -1, "salary_avg": 33},
        {"job_id": -2, "salary_avg": 0},
        {"job_id": -3},
    ]
    job_skills = []
    for job_id in range(900):
        is_engineer = job_id % 2
        has_valued_skill = job_id % 3 == 0
        salary = (
            50_000 * (2 if is_engineer else 1) * (6 if has_valued_skill else 5) // 5
        )
        jobs.append(
            {
                "job_id": job_id,
                "job_category": "Engineer" if is_engineer else "Analyst",
                "salary_avg": salary,
            }
        )
        skill_ids = [1] * has_valued_skill + [2] * ((job_id % 5 > 0) == is_engineer)
        job_skills += [
            {"job_id": job_id, "skill_id": skill_id} for skill_id in skill_ids
        ]
    tables = zip(
        schemas.STAR_TABLES,
        (
            jobs,
            build_numbered_records("skill_id", "skill_name", skill_names),
            job_skills,
        ),
    )
    star = schemas.StarSchema(
        *[create_df(spark, schemas.TABLES[name], records) for name, records in tables]
    )
    effects = tuples(estimate_skill_pay_effects(star), "skill_name", "pay_effect_pct")
    assert effects == list(
        zip(skill_names, [pytest.approx(20, abs=1), pytest.approx(0, abs=2), None])
    )


def test_frequent_title_words_do_not_displace_rarer_skill_feature(spark):
    # Each of the 5,000 title words appears in about 240 jobs, while the skill appears in only 200.
    title_expr = "array_join(transform(sequence(1, 100), n -> concat('w', pmod(xxhash64(id, n), 5000))), ' ')"
    jobs_df = spark.range(12_000).selectExpr(
        "id AS job_id",
        f"{title_expr} AS job_title",
        "if(id % 2 = 0, 'Analyst', 'Engineer') AS job_category",
        "if(id < 200, 75e3, 5e4) * (1 + id % 2) AS salary_avg",
    )
    star = schemas.StarSchema(
        schemas.conform_to_schema(
            jobs_df, schemas.FACT_JOBS, optional=schemas.FACT_JOBS.names
        ),
        create_df(spark, schemas.DIM_SKILLS, [{"skill_id": 1, "skill_name": "rare"}]),
        spark.range(200).selectExpr("id AS job_id", "1L AS skill_id"),
    )
    assert tuples(estimate_skill_pay_effects(star), "pay_effect_pct") == [
        (pytest.approx(50, abs=4),)
    ]


def test_category_predictions_beat_majority_baseline_without_label_or_title_leakage(
    spark, medium
):
    star = TableFolder(spark, medium).star()
    predictions_df = predict_job_category(star)
    jobs_pdf = predictions_df.toPandas()
    test_pdf = jobs_pdf.query("split == 'test'")
    baseline = jobs_pdf.query("split == 'train'").job_category.mode()[0]
    assert (test_pdf.predicted_category == test_pdf.job_category).mean() >= (
        test_pdf.job_category == baseline
    ).mean() + 0.2

    star_without_titles = star._replace(jobs=star.jobs.drop("job_title"))
    perturbed_df = predict_job_category(
        overwrite_test_split_column(star_without_titles, "job_category", "Astronaut")
    )
    assert_same_rows(
        perturbed_df.select("job_id", "predicted_category"),
        predictions_df.select("job_id", "predicted_category"),
    )


def assert_valid_job_families(families_df, data_dir: str) -> None:
    job_skills_pdf = pd.DataFrame(
        read_parquet_records(data_dir, "job_skills"), columns=schemas.JOB_SKILLS.names
    )
    vectors = pd.crosstab(job_skills_pdf.job_id, job_skills_pdf.skill_id)
    families_pdf = families_df.toPandas().set_index("job_id").sort_index()
    assert families_pdf.skill_count.to_dict() == vectors.sum(axis=1).to_dict()
    assert set(families_pdf.cluster_id) <= set(range(8))

    centroids = vectors.groupby(families_pdf.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: ((vectors - centroid) ** 2).sum(axis=1)
            for cluster_id, centroid in centroids.iterrows()
        }
    )
    assigned_distances = [
        distances.at[job_id, cluster_id]
        for job_id, cluster_id in families_pdf.cluster_id.items()
    ]
    assert families_pdf.distance.tolist() == pytest.approx(assigned_distances, abs=1e-6)
    if len(families_pdf) >= 1000:
        assert (
            families_pdf.distance.sum()
            <= 0.88 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
        )
        assert (families_pdf.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.95


def test_job_clustering_raises_when_not_converged(spark, medium):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_jobs_by_skills(
            TableFolder(spark, medium).read("job_skills"), max_passes=1
        )


def test_job_clustering_is_independent_of_partitioning(
    spark, medium, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("hirelens.models.families.JOBS_PER_TASK", 500)
    job_skills_df = TableFolder(spark, medium).read("job_skills")
    families_df = cluster_jobs_by_skills(job_skills_df)
    assert_same_rows(
        cluster_jobs_by_skills(job_skills_df.repartition(3, "skill_id")), families_df
    )
    assert_valid_job_families(families_df, medium)


def test_suggestions_recover_held_out_keywords(spark, medium):
    folder = TableFolder(spark, medium)
    descriptions = [
        row["description"].lower()
        for row in read_parquet_records(medium, "postings")
        if row["description"]
    ]
    skill_names = sorted(
        {row["skill_name"] for row in read_parquet_records(medium, "skill_keywords")}
    )
    held_out = {
        name
        for name in skill_names[::6]
        if sum(name in text for text in descriptions) >= 20
    }
    dictionary_df = folder.read("skill_keywords").where(
        ~F.col("skill_name").isin(*held_out)
    )
    terms = [
        term
        for (term,) in tuples(
            suggest_skill_keywords(folder.read("postings"), dictionary_df), "term"
        )
    ]
    assert len(held_out) > 10 and len(
        held_out & set(terms[: 2 * len(held_out)])
    ) >= 0.85 * len(held_out)
    assert not set(terms) & (set(skill_names) - held_out)


def test_suggestions_distinguish_synonyms_from_new_keywords(spark):
    known_skills = [
        "sql",
        "python",
        "power bi",
        "excel",
        "c++",
        "kafka",
        "scala",
        "tableau",
        "docker",
        "git",
    ]
    templates = [
        "We build on %s daily.",
        "You are fluent in %s and humble.",
        "Nice to have: %s!",
    ]
    descriptions = [
        template % name
        for template in templates
        for name in [*known_skills, "Power-BI", "Glint DB"]
    ]
    descriptions += [
        f"Our records live in {name} today." for name in [*known_skills[:5], "Glint DB"]
    ]
    descriptions += [
        f"Most code is written in {name} here." for name in known_skills[1:]
    ]
    descriptions += ["We build on trust daily."] * 50 + [None, "", "..."]
    postings_df = create_df(
        spark,
        schemas.POSTINGS,
        build_numbered_records("src_ord", "description", descriptions),
    )
    suggestions_df = suggest_skill_keywords(
        postings_df, build_skill_dictionary(spark, {"Tools": known_skills})
    )
    expected = [("glint db", "keyword", "sql"), ("power-bi", "synonym", "power bi")]
    assert tuples(suggestions_df, "term", "kind", "similar_skill") == expected
