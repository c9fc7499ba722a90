"""SCD Type 2 history of listing changes, which the warehouse otherwise drops or overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.cleaning import clean_text_fields, normalize_salaries
from hirelens.operators.numbering import number_rows, compute_running_totals
from hirelens.operators.skew import split_by_hot_keys, with_group_totals
from hirelens.runtime import materialize
from hirelens.schemas import LISTING_KEY

STATE = (*LISTING_KEY, "salary_text", "salary_min", "salary_max")


def listing_history(listings: DataFrame) -> DataFrame:
    """Return one row per ``url`` and ``version``: a run of consecutive rows, by ``src_ord``, with the same state.

    The state is the trimmed title, company and location, the salary text and both numeric bounds. A version
    is valid from ``from_ord`` until ``to_ord``, which is null for the current one. ``changed_fields`` lists the
    fields that differ from the previous version. Rows without a url are dropped.

    Most listings need a single shuffle. Hot keys (urls seen or edited very often) are spread across tasks.
    """
    snapshots = normalize_salaries(
        clean_text_fields(listings.filter("url != ''"), LISTING_KEY)
    )
    snapshots = snapshots.select(
        "url", "src_ord", "date_posted", F.struct(*STATE).alias("state")
    )
    regular_df, hot_df = split_by_hot_keys(snapshots, "url")
    # Materialize first, as the global sort would otherwise scan all listings twice.
    hot_df = materialize(hot_df, "hot-listings")
    versions = _build_versions_windowed(regular_df).unionByName(
        _build_versions_distributed(hot_df)
    )
    return versions.selectExpr(
        "url",
        "int(run) AS version",
        *[f"opening.{name}" for name in STATE],
        "from_ord",
        "to_ord",
        "times_seen",
        "first_posted",
        "opening.changed_fields",
    )


def _build_versions_windowed(df: DataFrame) -> DataFrame:
    """Build each url's versions, numbered from 1 in ``run``, with their ``to_ord``, in a single shuffle by url."""
    url_window = Window.partitionBy("url")
    ordered_window = url_window.orderBy("src_ord")
    flagged = _flag_version_starts(
        df.withColumn("earlier", F.lag("state").over(ordered_window))
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = _aggregate_versions(
        flagged.withColumn("run", F.sum("starts").over(cumulative_window))
    )
    return runs.withColumn("to_ord", F.lead("from_ord").over(url_window.orderBy("run")))


def _build_versions_distributed(df: DataFrame) -> DataFrame:
    """Like :func:`_build_versions_windowed`, for urls too large for one task, at the cost of several shuffles.

    Rows are numbered globally, then self-joined on row number to look up the previous state.
    """
    df = number_rows(df, ["url", "src_ord"], "row")
    with_previous = df.join(
        df.selectExpr("url", "row + 1 AS row", "state AS earlier"),
        ["url", "row"],
        "left",
    )
    with_totals, _ = compute_running_totals(
        _flag_version_starts(with_previous), ["row"], "starts"
    )
    runs = materialize(
        _aggregate_versions(
            with_totals.withColumn("run", F.expr("starts_before + starts"))
        ),
        "versions",
    )
    run_ends = runs.selectExpr("url", "run - 1 AS run", "from_ord AS to_ord")
    versions = with_group_totals(runs, "url", "run", {"first_run": F.min("run")}).join(
        run_ends, ["url", "run"], "left"
    )
    return versions.withColumn("run", F.expr("run - first_run + 1")).drop("first_run")


def _flag_version_starts(df: DataFrame) -> DataFrame:
    """Flag rows whose ``state`` differs from the previous state (``earlier``), and drop both columns.

    Adds ``starts`` (1 or 0) and, on flagged rows, an ``opening`` struct with the new state and changed fields.
    """
    diff_template = "if(earlier IS NULL OR state.{0} <=> earlier.{0}, NULL, '{0}')"
    changed_fields = F.array(
        *[F.expr(diff_template.format(name)) for name in sorted(STATE)]
    )
    is_new_version = ~F.col("state").eqNullSafe(F.col("earlier"))
    new_state = F.when(
        is_new_version,
        F.struct("state.*", F.array_compact(changed_fields).alias("changed_fields")),
    )
    return df.withColumns(
        {"starts": is_new_version.cast("long"), "opening": new_state}
    ).drop("state", "earlier")


def _aggregate_versions(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("url", "run").agg(
        F.any_value("opening", True).alias("opening"),
        F.min("src_ord").alias("from_ord"),
        F.count("*").alias("times_seen"),
        F.min("date_posted").alias("first_posted"),
    )
