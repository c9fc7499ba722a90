"""Full (postings feed) and incremental (listings batch) refreshes of the warehouse and its BI exports."""

import json
import logging

from pyspark.sql import SparkSession

from hirelens.plans.export import export_bi_tables, read_skill_fit
from hirelens.plans.ingest import ingest_postings
from hirelens.plans.maintenance import upsert_listings
from hirelens.plans.outcome import Outcome
from hirelens.plans.transform import clean_listings, extract_skills
from hirelens.plans.warehouse import load_warehouse
from hirelens.sources import files
from hirelens.sources.folders import TableFolder

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "tag", "load", "export")
PROGRESS_FILE = "_progress.json"


def refresh_market(
    spark: SparkSession,
    postings_path: str,
    work_path: str,
    salaries_path: str | None = None,
    dictionary_path: str | None = None,
    profile_path: str | None = None,
    limit: int | None = None,
    whole_descriptions: bool = False,
    whole_word: bool = False,
    buckets: int | None = None,
    stage: str | None = None,
    resume: bool = False,
) -> Outcome:
    """Run the ingest, clean, tag, load and export stages, writing each stage's output under ``work_path``.

    The outputs are ``raw_listings``, ``star``, ``warehouse`` and ``exports``. With ``stage``, only that
    stage runs, reading the previous stage's output. With ``resume``, stages completed by an earlier run
    are skipped, unless an option or an input file's name, size or modification time has changed.
    The result's rows are the ``skill_fit`` export, or the rows of the selected ``stage``.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stage!r}; choose one of {STAGES}")
    raw_path, star_path, warehouse_path, export_path = (
        files.join(work_path, name)
        for name in ("raw_listings", "star", "warehouse", "exports")
    )
    jobs_path = files.join(star_path, "fact_jobs")
    stage_runners = {
        "ingest": lambda: ingest_postings(
            spark,
            postings_path,
            raw_path,
            salaries_path,
            limit,
            whole_descriptions=whole_descriptions,
        ),
        "clean": lambda: clean_listings(spark, raw_path, jobs_path),
        "tag": lambda: extract_skills(
            spark, jobs_path, star_path, dictionary_path, whole_word
        ),
        "load": lambda: load_warehouse(spark, star_path, warehouse_path, buckets),
        "export": lambda: export_bi_tables(
            spark, warehouse_path, export_path, profile_path
        ),
    }
    input_paths = [postings_path, salaries_path, dictionary_path, profile_path]
    fingerprints = [
        path and files.compute_fingerprint(spark, path) for path in input_paths
    ]
    checkpoint = _RefreshCheckpoint(
        spark,
        work_path,
        [*fingerprints, limit, whole_descriptions, whole_word, buckets],
    )

    def run_stage(name: str) -> Outcome:
        log.info("Running stage %s", name)
        # A stage is marked complete only if all of its upstream stages are complete.
        completed_upstream_count = min(checkpoint.finished(), STAGES.index(name))
        checkpoint.record(completed_upstream_count)
        result = stage_runners[name]()
        if completed_upstream_count == STAGES.index(name):
            checkpoint.record(completed_upstream_count + 1)
        return result

    if stage is not None:
        return run_stage(stage)
    metrics, tables = {}, {}
    for result in map(run_stage, STAGES[checkpoint.finished() if resume else 0 :]):
        metrics |= result.figures
        tables |= result.tables
    return Outcome(read_skill_fit(spark, export_path), metrics, tables)


def refresh_from_batch(
    spark: SparkSession,
    listings_path: str,
    warehouse_path: str,
    export_path: str,
    dictionary_path: str | None = None,
    profile_path: str | None = None,
    output_path: str | None = None,
    whole_word: bool = False,
) -> Outcome:
    """Upsert and tag one batch of raw listings, then export the resulting warehouse.

    The new version is written to ``output_path`` if given, otherwise to the source warehouse. The result has
    one row per job and skill, with the job's ``action``. Jobs without skills appear once with a null skill.
    """
    upsert_result = upsert_listings(
        spark, listings_path, warehouse_path, output_path, dictionary_path, whole_word
    )
    export_result = export_bi_tables(
        spark, output_path or warehouse_path, export_path, profile_path
    )
    skills_df, pairs_df = TableFolder(
        spark, output_path or warehouse_path
    ).skill_tables()
    return Outcome(
        upsert_result.rows.join(pairs_df.join(skills_df, "skill_id"), "job_id", "left"),
        upsert_result.figures,
        export_result.tables,
    )


class _RefreshCheckpoint:
    """Track the number of completed stages for a set of inputs.

    A partially written checkpoint, or one recorded for different inputs, counts as zero completed stages.
    """

    def __init__(self, spark: SparkSession, work_path: str, inputs: list):
        self.spark = spark
        self.path = files.join(work_path, PROGRESS_FILE)
        self.inputs = list(map(str, inputs))

    def finished(self) -> int:
        try:
            state = json.loads(files.read_metadata_file(self.spark, self.path))
        except json.JSONDecodeError:
            return 0
        return len(state["finished"]) if state["inputs"] == self.inputs else 0

    def record(self, stage_count: int) -> None:
        files.write_metadata_file(
            self.spark,
            self.path,
            json.dumps({"inputs": self.inputs, "finished": STAGES[:stage_count]}),
        )
