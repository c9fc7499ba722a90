"""The job result type and metric collection."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A job's main output (``rows``), metrics (``figures``) and summary ``tables``.

    The summary tables are evaluated lazily from the job's output. If ``refused`` is true, the job
    rejected its input and wrote nothing, and ``rows`` holds the validation errors.
    """

    rows: DataFrame
    figures: dict[str, int] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    refused: bool = False

    def __post_init__(self) -> None:
        if self.figures:
            log.info("Finished with %s", self.figures)

    def show(self, max_rows: int = 50) -> None:
        """Print the metrics and summary tables."""
        for name, value in self.figures.items():
            print(f"{name.replace('_', ' ')}: {value:,}")
        for name, df in self.tables.items():
            print(f"\n{name.replace('_', ' ')}")
            df.show(max_rows, truncate=60)


def observe_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to ``df`` as observed metrics, computed during the write without an extra scan."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *[F.expr(sql).alias(name) for name, sql in metric_exprs.items()],
        ),
        observation,
    )
