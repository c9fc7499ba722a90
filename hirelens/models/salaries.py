"""Salary regression trained on jobs with a stated salary.

Role, seniority, location and skills affect pay multiplicatively, so the model is a ridge regression on log
salary. Each skill and categorical value has its own feature, while title words are hashed into shared buckets.
"""

import math
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.models.features import (
    SKILL_TOKEN_PREFIX,
    fit_encoder,
    label_tokens,
    split,
    with_skill_tokens,
    word_tokens,
)
from hirelens.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from hirelens.runtime import checkpoint, create_local_df, run_concurrently
from hirelens.schemas import StarSchema

# Salaries more than a factor of four from the median are treated as data entry errors and excluded from training.
MAX_LOG_RATIO = math.log(4)
# Shrinks the coefficients of rare tokens. It is divided by the number of jobs, so it weakens with more data.
RIDGE_PENALTY = 1.0
# Labels quantized to this binary grid (0.1% steps) sum exactly, so task order cannot change the model.
LABEL_QUANTIZATION_STEPS = 1024
TITLE_WORD_BUCKETS = 1024


class PayModel(NamedTuple):
    """Predicts the log ratio of a job's salary to the ``median`` from its tokens."""

    median: float
    encoder: CountVectorizerModel
    regression: LinearRegressionModel


def predict_salaries(star: StarSchema) -> DataFrame:
    """Return each job's ``split``, ``salary_avg`` and ``predicted_salary``, fitting on the train split.

    If the train split has no positive salary, the prediction is 1.
    """
    jobs = _build_job_features(star).withColumn("split", split(F.isnull("salary_avg")))
    estimate = F.lit(1.0)
    if model := _fit_pay_model(jobs.filter("split = 'train'")):
        jobs = model.regression.transform(model.encoder.transform(jobs))
        clipped_log_ratio = F.least(
            F.greatest("prediction", F.lit(-MAX_LOG_RATIO)), F.lit(MAX_LOG_RATIO)
        )
        estimate = model.median * F.exp(clipped_log_ratio)
    return jobs.select(
        "job_id", "split", "salary_avg", estimate.alias("predicted_salary")
    )


def estimate_skill_pay_effects(star: StarSchema) -> DataFrame:
    """Estimate each skill's percentage effect on pay, holding the other features constant.

    A simple mean is confounded by the roles, seniority levels and other skills that co-occur with a skill;
    the regression controls for them. ``pay_effect_pct`` is null for skills that appear in no job with a salary.
    """
    model = _fit_pay_model(
        _build_job_features(star._replace(jobs=star.jobs.filter("salary_avg > 0")))
    )
    weights = (
        zip(model.encoder.vocabulary, model.regression.coefficients) if model else ()
    )
    weights_df = create_local_df(
        star.jobs.sparkSession, weights, "token string, weight double"
    )
    skill_weights = star.skills.withColumn(
        "token", F.concat(F.lit(SKILL_TOKEN_PREFIX), "skill_id")
    ).join(weights_df, "token", "left")
    effects = skill_weights.select(
        "skill_name",
        "skill_category",
        (F.expm1("weight") * 100).alias("pay_effect_pct"),
    )
    return effects.orderBy(F.desc("pay_effect_pct"), "skill_name")


def _build_job_features(star: StarSchema) -> DataFrame:
    """Return each job's id, salary and feature ``tokens``."""
    categorical_tokens = label_tokens("job_category", "seniority", "city", "work_model")
    tokens = F.concat(
        categorical_tokens, word_tokens("job_title", TITLE_WORD_BUCKETS), "skill_tokens"
    )
    return checkpoint(
        with_skill_tokens(star).select("job_id", "salary_avg", tokens.alias("tokens"))
    )


def _fit_pay_model(jobs: DataFrame) -> PayModel | None:
    """Fit a model on the ``jobs`` with a positive salary, or return None if there are none."""
    jobs_with_salary = jobs.filter("salary_avg > 0")
    salary_stats, encoder = run_concurrently(
        jobs.sparkSession,
        lambda: exact_quantiles(
            value_counts(jobs_with_salary, [], "salary_avg"), [], MEDIAN
        ).first(),
        lambda: fit_encoder(jobs_with_salary),
    )
    if salary_stats is None:
        return None
    median = float(salary_stats.median)
    label = (
        F.rint(F.log(F.col("salary_avg") / median) * LABEL_QUANTIZATION_STEPS)
        / LABEL_QUANTIZATION_STEPS
    )
    train_df = (
        encoder.transform(jobs_with_salary)
        .withColumn("label", label)
        .filter(F.abs("label") <= MAX_LOG_RATIO)
    )
    regression = LinearRegression(
        regParam=RIDGE_PENALTY / salary_stats.size, standardization=False
    )
    return PayModel(median, encoder, regression.fit(train_df))
