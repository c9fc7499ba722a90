"""Predict a category for jobs whose title matches no rule."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.models.features import fit_encoder, split, with_skill_tokens, word_tokens
from hirelens.runtime import checkpoint, run_concurrently
from hirelens.schemas import StarSchema
from hirelens.vocabulary import OTHER

WORD_BUCKETS = 1 << 16


def predict_job_category(star: StarSchema) -> DataFrame:
    """Return each job's ``split``, ``job_category`` and ``predicted_category``, fitting on the train split.

    The model is naive Bayes over description words and skills, which trains in a single pass. The title
    is excluded to avoid label leakage, since the labels are derived from it. The prediction is null
    only if the train split is empty.
    """
    tokens = F.concat(word_tokens("description", WORD_BUCKETS), "skill_tokens")
    jobs = checkpoint(
        with_skill_tokens(star).select(
            "job_id",
            split(F.col("job_category") == OTHER).alias("split"),
            "job_category",
            tokens.alias("tokens"),
        )
    )
    train_df = jobs.filter("split = 'train'")
    if train_df.isEmpty():
        return jobs.drop("tokens").withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    indexer = StringIndexer(
        inputCol="job_category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model, encoder = run_concurrently(
        jobs.sparkSession, lambda: indexer.fit(train_df), lambda: fit_encoder(train_df)
    )
    classifier = NaiveBayes(rawPredictionCol="", probabilityCol="")
    model = Pipeline(stages=[encoder, classifier]).fit(
        indexer_model.transform(train_df)
    )
    predicted = F.lit(indexer_model.labels)[F.col("prediction").cast("int")]
    return model.transform(jobs).select(
        "job_id", "split", "job_category", predicted.alias("predicted_category")
    )
