"""Tables maintained incrementally from streams of postings, listings and saved pages.

Late data must be counted no matter how late it arrives, so a watermark could never evict state. State is
therefore stored in Parquet rather than in the executors' state stores. It is built from sum, min and max
aggregates, so the result does not depend on batch order or size.
"""

from abc import ABC, abstractmethod

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import epoch_millis_to_date
from hirelens.functions.numbers import percent
from hirelens.operators.bounded import is_auto_broadcastable
from hirelens.operators.cleaning import categorize_title, clean_text_fields
from hirelens.operators.feeds import (
    adapt_postings,
    filter_base_salaries,
    extract_job_cards,
    filter_by_title,
)
from hirelens.operators.matching import KeywordMatcher, filter_hits_by_rule
from hirelens.operators.skew import plan_batch_salting, get_group_size_stats
from hirelens.runtime import (
    create_local_df,
    create_scratch_dir,
    repartition_small_scan,
    run_concurrently,
)
from hirelens.schemas import (
    DATE,
    DOUBLE,
    FEED_LISTINGS,
    INT,
    LISTING_KEY,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from hirelens.sources import files
from hirelens.sources.buckets import write_bucketed
from hirelens.sources.tables import write_table
from hirelens.streaming.tables import UpsertTable


class IncrementalTable(ABC):
    """A persisted table that is updated one micro-batch at a time."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the next micro-batch. Replaying the latest batch is a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""


class RawListingsTable(IncrementalTable):
    """Raw listings derived from postings, written exactly once to Parquet with one partition per batch.

    If the ``salaries`` lookup table is too large to broadcast, it is bucketed by job id up front, so batches
    avoid shuffling it and read only their own id range. Its maximum row count per id is also computed only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, salaries: DataFrame | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.salaries = salaries
        self.bucketed = salaries is not None and not is_auto_broadcastable(salaries)
        if self.bucketed:
            bucketed_path = files.join(
                create_scratch_dir(spark, "base-salaries"), "rows"
            )
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.salaries = write_bucketed(
                filter_base_salaries(salaries), bucketed_path, num_buckets
            )
            self.most_per_job, _ = get_group_size_stats(self.salaries, "job_id")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_path = files.join(self.path, f"batch={batch_id}")
        if files.exists(self.spark, files.join(partition_path, "_SUCCESS")):
            return
        if not self.bucketed:
            write_table(adapt_postings(batch_df, self.salaries), partition_path)
            return
        # Every scan of a micro-batch decodes all of its columns, so plan the join from a persisted copy of its ids.
        job_ids_df = (
            filter_by_title(batch_df).select("job_id").persist(StorageLevel.DISK_ONLY)
        )
        try:
            pruned_salaries_df = self.salaries_near(job_ids_df)
            salting_plan = plan_batch_salting(
                job_ids_df, pruned_salaries_df, "job_id", self.most_per_job
            )
        finally:
            job_ids_df.unpersist()
        write_table(
            adapt_postings(batch_df, pruned_salaries_df, lanes=salting_plan),
            partition_path,
        )

    def salaries_near(self, batch_df: DataFrame) -> DataFrame:
        """Filter salaries to the job id range of ``batch_df``. The files are sorted, which enables data skipping."""
        return self.salaries.filter(
            F.col("job_id").between(
                *batch_df.agg(F.min("job_id"), F.max("job_id")).first()
            )
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, files.join(self.path, "batch=*")):
            return create_local_df(self.spark, [], FEED_LISTINGS)
        return self.spark.read.schema(FEED_LISTINGS).parquet(self.path).drop("batch")


class CurrentListingsTable(IncrementalTable):
    """Raw listings deduplicated by title, company and location, with occurrence counts and first and last post dates.

    The url and source come from the row with the lowest ``src_ord``, even if that row arrives last.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            **dict.fromkeys(LISTING_KEY, TEXT),
            earliest=build_schema(src_ord=LONG, url=TEXT, source=TEXT),
            times_seen=LONG,
            first_posted=DATE,
            last_posted=DATE,
        )
        aggregations = {
            "earliest": "min",
            "times_seen": "sum",
            "first_posted": "min",
            "last_posted": "max",
        }
        self.table = UpsertTable(spark, path, schema, LISTING_KEY, aggregations)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = clean_text_fields(batch_df, LISTING_KEY).selectExpr(
            *LISTING_KEY,
            "struct(src_ord, url, source) AS earliest",
            "1L AS times_seen",
            "date_posted AS first_posted",
            "date_posted AS last_posted",
        )
        self.table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "earliest.src_ord AS first_src_ord",
            *LISTING_KEY,
            "earliest.url",
            "earliest.source",
            "times_seen",
            "first_posted",
            "last_posted",
        )


class CardSightingsTable(IncrementalTable):
    """First-seen time, last-seen time and latest title per listing url, derived from saved result pages."""

    def __init__(self, spark: SparkSession, path: str):
        latest_schema = build_schema(
            fetched_at=TIMESTAMP, page_id=LONG, card_no=INT, job_title=TEXT
        )
        schema = build_schema(
            url=TEXT,
            sightings=LONG,
            page_count=LONG,
            first_seen=TIMESTAMP,
            latest=latest_schema,
        )
        aggregations = {
            "sightings": "sum",
            "page_count": "sum",
            "first_seen": "min",
            "latest": "max",
        }
        self.table = UpsertTable(spark, path, schema, ["url"], aggregations)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        cards_df = extract_job_cards(
            repartition_small_scan(batch_df, "page_id")
        ).filter("url IS NOT NULL")
        # Each page id arrives only once, so page counts are additive across batches.
        per_page_df = cards_df.groupBy("url", "page_id").agg(
            F.count("*").alias("sightings"),
            F.lit(1).cast("long").alias("page_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max(F.struct("fetched_at", "page_id", "card_no", "job_title")).alias(
                "latest"
            ),
        )
        self.table.upsert(per_page_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "url",
            "sightings",
            "page_count",
            "first_seen",
            "latest.fetched_at AS last_seen",
            "latest.job_title AS latest_title",
        )


class DailyPostingsTable(IncrementalTable):
    """Row counts and exact distinct job id counts of postings, per listing day and job category.

    A state table (``ledger``) tracks the ids seen for each day. Each batch increments the counts by its rows
    and its previously unseen ids, so stored data is never recounted. Rows without a valid timestamp are
    quarantined in the state table under a null day.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_schema = build_schema(listed_day=DATE, job_category=TEXT)
        state_schema = build_schema(key_schema, job_id=TEXT, copies=LONG)
        self.ledger = UpsertTable(
            spark,
            files.join(path, "ledger"),
            state_schema,
            [*key_schema.names, "job_id"],
            {"copies": "sum"},
        )
        aggregations = {"row_count": "sum", "posting_count": "sum"}
        self.table = UpsertTable(
            spark,
            path,
            build_schema(key_schema, **dict.fromkeys(aggregations, LONG)),
            key_schema.names,
            aggregations,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumns(
            {
                "listed_day": epoch_millis_to_date(F.col("listed_time")),
                "copies": F.lit(1).cast("long"),
            }
        )
        updates_df = categorize_title(dated_df, title="title").select(
            *self.ledger.schema.names
        )
        prior_state_df = self.ledger.stored_before(batch_id)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.ledger.upsert(updates_df, batch_id),
            lambda: self.table.upsert(
                self._additions(
                    updates_df.filter("listed_day IS NOT NULL"), prior_state_df
                ),
                batch_id,
            ),
        )

    def _additions(self, updates_df: DataFrame, prior_state_df: DataFrame) -> DataFrame:
        """Compute the daily count increments for each job id in a batch."""
        # Days have low cardinality, so they are safe to collect. Literal predicates are pushed down to the scan,
        # which skips the state table's other days and, because feed ids increase, most of its older files.
        days, min_id, max_id = updates_df.agg(
            F.collect_set("listed_day"), F.min("job_id"), F.max("job_id")
        ).first()
        day_filter = F.expr(
            "listed_day IN ({})".format(
                ", ".join(f"DATE '{day}'" for day in days) or "NULL"
            )
        )
        pruned_state_df = prior_state_df.filter(
            day_filter & F.col("job_id").between(min_id, max_id)
        )
        batch_ids_df = self.ledger.combine(updates_df)
        # The state table is on the left, so a batch small enough to broadcast filters it without a shuffle.
        seen_df = pruned_state_df.join(
            batch_ids_df, self.ledger.key, "left_semi"
        ).select(*self.ledger.key, F.lit(True).alias("seen"))
        return batch_ids_df.join(
            seen_df.distinct(), self.ledger.key, "left"
        ).selectExpr(
            *self.table.key,
            "copies AS row_count",
            "bigint(job_id IS NOT NULL AND seen IS NULL) AS posting_count",
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def set_aside(self) -> DataFrame:
        """Return the count (``copies``) of rows without a valid timestamp, per category and ``job_id``."""
        return self.ledger.read().filter("listed_day IS NULL").drop("listed_day")


class SkillDemandTable(IncrementalTable):
    """The number of postings whose description mentions each skill, and their percentage of all postings read."""

    def __init__(self, spark: SparkSession, path: str, dictionary_df: DataFrame):
        self.matcher = KeywordMatcher(dictionary_df)
        schema = build_schema(
            skill_name=TEXT,
            skill_category=TEXT,
            posting_count=LONG,
            pct_of_postings=DOUBLE,
        )
        self.table = UpsertTable(
            spark,
            path,
            schema,
            ["skill_name", "skill_category"],
            {"posting_count": "sum"},
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = self.matcher.search(
            repartition_small_scan(batch_df, "src_ord"),
            "src_ord",
            hits=F.coalesce("description", F.lit("")),
        )
        # Each posting also counts toward a null sentinel skill, whose row tracks the total without a second scan.
        mentions_df = matches_df.select(
            F.inline(F.array_append(filter_hits_by_rule("hits"), F.lit(None)))
        )
        increments_df = mentions_df.selectExpr(*self.table.key, "1L AS posting_count")
        counts_df = self.table.combine(
            increments_df.union(self.table.read().drop("pct_of_postings"))
        )
        # The unpartitioned window holds at most one row per keyword, and the largest count is the total.
        total = F.max("posting_count").over(Window.partitionBy())
        self.table.replace(
            counts_df.withColumn("pct_of_postings", percent("posting_count", total)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("skill_name IS NOT NULL")
