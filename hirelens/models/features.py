"""Bag-of-tokens features and the train/test split for job models."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import distinct_words
from hirelens.operators.baskets import filter_known_pairs, build_skill_baskets
from hirelens.schemas import StarSchema

# Jobs whose id is a multiple of this are held out for testing, so splits stay stable as the table grows.
TEST_SPLIT_MODULUS = 5
SKILL_TOKEN_PREFIX = "skill="


def split(is_unlabelled: Column) -> Column:
    """Return 'unknown' for unlabelled jobs, 'test' for held-out jobs and 'train' otherwise."""
    return (
        F.when(is_unlabelled, "unknown")
        .when(F.col("job_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )


def with_skill_tokens(star: StarSchema) -> DataFrame:
    """Return all jobs with a ``skill_tokens`` array of tokens such as 'skill=7'; empty for jobs without skills."""
    baskets = build_skill_baskets(filter_known_pairs(star.skills, star.pairs))
    tokens = F.expr(
        f"coalesce(transform(basket, id -> concat('{SKILL_TOKEN_PREFIX}', id)), array())"
    )
    return (
        star.jobs.join(baskets, "job_id", "left")
        .withColumn("skill_tokens", tokens)
        .drop("basket")
    )


def label_tokens(*columns: str) -> Column:
    """Return a token such as 'city=cork' for each of the categorical ``columns``."""
    return F.array(*[F.concat_ws("=", F.lit(name), F.lower(name)) for name in columns])


def word_tokens(text_col: str, num_buckets: int) -> Column:
    """Return a token such as 'word=17' for each distinct word. Feature hashing bounds the vocabulary size."""
    return F.transform(
        distinct_words(text_col),
        lambda word: F.concat(
            F.lit("word="), F.pmod(F.xxhash64(word), F.lit(num_buckets))
        ),
    )


def fit_encoder(examples: DataFrame) -> CountVectorizerModel:
    """Fit an encoder from ``tokens`` to binary ``features``, with one feature per distinct token in ``examples``.

    Tokens are skills, categorical values and word buckets, so the vocabulary does not grow with the number of jobs.
    """
    tokens = examples.select(F.explode("tokens")).distinct()
    # The vocabulary must not be empty, so fall back to the empty string, which is never a real token.
    vocabulary = sorted(token for (token,) in tokens.collect()) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    )
