"""Streaming jobs that load files from a landing directory into a table."""

from pyspark.sql import SparkSession

from hirelens import schemas
from hirelens.plans.ingest import read_posting_salaries
from hirelens.plans.outcome import Outcome
from hirelens.sources import files
from hirelens.sources.dictionary import load_skill_dictionary
from hirelens.streaming import trackers
from hirelens.streaming.arrivals import FileStreamSource

# The input schema required by each table that a stream can maintain.
STREAM_INPUT_SCHEMAS = {
    "raw-listings": schemas.POSTINGS,
    "current-listings": schemas.JOBS_RAW,
    "skill-demand": schemas.select_fields(schemas.POSTINGS, "src_ord", "description"),
    "daily-postings": schemas.select_fields(
        schemas.POSTINGS, "src_ord", "job_id", "title", "listed_time"
    ),
    "card-sightings": schemas.RESULT_PAGES,
}


def follow_arrivals(
    spark: SparkSession,
    table: str,
    arrivals_path: str,
    output_path: str,
    salaries_path: str | None = None,
    dictionary_path: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> Outcome:
    """Incrementally update a table from the files that arrive in a directory.

    ``table`` is raw-listings (which uses ``salaries_path``), current-listings, skill-demand (which
    uses ``dictionary_path``), daily-postings or card-sightings. The job stops once it has processed all
    available files, unless a trigger ``interval`` such as '5 minutes' keeps it running. On restart, it
    processes only new files.
    """
    if table not in STREAM_INPUT_SCHEMAS:
        raise ValueError(
            f"Unknown table {table!r}; choose one of {list(STREAM_INPUT_SCHEMAS)}"
        )
    files.require_disjoint_paths(spark, output_path, arrivals_path)
    source = FileStreamSource(
        spark, arrivals_path, STREAM_INPUT_SCHEMAS[table], files_per_batch, file_format
    )
    match table:
        case "raw-listings":
            sink = trackers.RawListingsTable(
                spark, output_path, read_posting_salaries(spark, salaries_path)
            )
        case "current-listings":
            sink = trackers.CurrentListingsTable(spark, output_path)
        case "skill-demand":
            sink = trackers.SkillDemandTable(
                spark, output_path, load_skill_dictionary(spark, dictionary_path)
            )
        case "daily-postings":
            sink = trackers.DailyPostingsTable(spark, output_path)
        case _:
            sink = trackers.CardSightingsTable(spark, output_path)
    source.follow(sink.update, output_path, interval).awaitTermination()
    result_df = sink.read()
    return Outcome(result_df, tables={table: result_df})
