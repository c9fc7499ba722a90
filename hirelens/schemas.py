"""Schemas for every table passed between pipeline jobs. Columns are always matched by name."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hirelens.functions.numbers import numeric_text_or_null

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()
MONEY = DecimalType(18, 3)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and then ``columns``. A repeated name overrides the type but keeps its position."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


_PERIOD_PAY = build_schema(
    max_salary=DOUBLE, min_salary=DOUBLE, med_salary=DOUBLE, pay_period=TEXT
)

POSTINGS = build_schema(
    build_schema(
        src_ord=LONG,
        job_id=TEXT,
        title=TEXT,
        company_name=TEXT,
        location=TEXT,
        description=TEXT,
    ),
    _PERIOD_PAY,
    formatted_work_type=TEXT,
    listed_time=DOUBLE,
)
POSTING_SALARIES = build_schema(
    build_schema(salary_ord=LONG, job_id=TEXT),
    _PERIOD_PAY,
    currency=TEXT,
    compensation_type=TEXT,
)
SALARY_SURVEY = build_schema(
    src_ord=LONG,
    work_year=INT,
    job_title=TEXT,
    job_category=TEXT,
    salary_in_usd=LONG,
    experience_level=TEXT,
    employment_type=TEXT,
    work_setting=TEXT,
    company_location=TEXT,
    company_size=TEXT,
)
RESULT_PAGES = build_schema(page_id=LONG, url=TEXT, html=TEXT, fetched_at=TIMESTAMP)

# Common schema that all feeds are mapped to. Each feed prepends its own ordinal columns.
LISTING = build_schema(
    job_title=TEXT,
    company=TEXT,
    location=TEXT,
    salary_text=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    seniority=TEXT,
    description=TEXT,
    date_posted=DATE,
    url=TEXT,
    source=TEXT,
)
FEED_LISTINGS = build_schema(build_schema(src_ord=LONG, salary_ord=LONG), LISTING)
JOBS_RAW = build_schema(
    build_schema(src_ord=LONG), LISTING, salary_min=TEXT, salary_max=TEXT
)
TYPED_LISTINGS = build_schema(JOBS_RAW, salary_min=MONEY, salary_max=MONEY)

# Deduplication key: listings that match on these columns are the same job.
LISTING_KEY = ("job_title", "company", "location")

FACT_JOBS = build_schema(
    job_id=LONG,
    job_title=TEXT,
    job_category=TEXT,
    company=TEXT,
    location=TEXT,
    city=TEXT,
    work_model=TEXT,
    seniority=TEXT,
    salary_min=MONEY,
    salary_max=MONEY,
    salary_avg=MONEY,
    salary_text=TEXT,
    description=TEXT,
    date_posted=DATE,
    url=TEXT,
    source=TEXT,
)
CLEANED_JOBS = build_schema(
    FACT_JOBS, salary_min=DOUBLE, salary_max=DOUBLE, salary_avg=DOUBLE
)
DIM_SKILLS = build_schema(skill_id=LONG, skill_name=TEXT, skill_category=TEXT)
JOB_SKILLS = build_schema(job_id=LONG, skill_id=LONG)

SKILL_KEYWORDS = build_schema(dict_ord=LONG, skill_name=TEXT, skill_category=TEXT)
PROFILE_SKILLS = build_schema(skill_name=TEXT)
CANDIDATE_SKILLS = build_schema(candidate_id=LONG, skill_name=TEXT)

TABLES = {
    "postings": POSTINGS,
    "posting_salaries": POSTING_SALARIES,
    "salary_survey": SALARY_SURVEY,
    "result_pages": RESULT_PAGES,
    "jobs_raw": JOBS_RAW,
    "skill_keywords": SKILL_KEYWORDS,
    "profile_skills": PROFILE_SKILLS,
    "candidate_skills": CANDIDATE_SKILLS,
    "fact_jobs": FACT_JOBS,
    "dim_skills": DIM_SKILLS,
    "job_skills": JOB_SKILLS,
    "staged_job_skills": JOB_SKILLS,
}

# Table names of the star schema, in StarSchema field order.
STAR_TABLES = ("fact_jobs", "dim_skills", "job_skills")


class StarSchema(NamedTuple):
    """The job fact table, the skill dimension and the job-skill bridge table."""

    jobs: DataFrame
    skills: DataFrame
    pairs: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by table name."""
        return dict(zip(STAR_TABLES, self))


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    Extra columns are dropped. A missing column raises an error unless it is ``optional``, in which
    case it is filled with null. Values that cannot be cast become null, and their rows are kept.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [
        name
        for name in schema.names
        if name not in source_types and name not in optional
    ]:
        raise ValueError(f"Missing columns {missing}; found {list(source_types)}")
    column_types = [
        (field.name, source_types.get(field.name), field.dataType) for field in schema
    ]
    return df.select(
        *[
            name if actual == expected else try_cast_column(name, actual, expected)
            for name, actual, expected in column_types
        ]
    )


def try_cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    """Cast a column to ``target_type``, returning null if the cast fails or ``source_type`` is None (missing)."""
    value = F.lit(None) if source_type is None else F.col(name)
    if source_type == TEXT and isinstance(target_type, DecimalType):
        # The decimal cast rejects zero with a huge exponent, and hangs on values extremely close to zero.
        value = F.when(
            numeric_text_or_null(value).try_cast(DOUBLE) == 0, "0"
        ).otherwise(numeric_text_or_null(value))
    elif source_type == TEXT and isinstance(target_type, FractionalType):
        value = numeric_text_or_null(value)
    elif source_type == TEXT and isinstance(target_type, IntegralType):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. '2024.0'.
        value = F.regexp_replace(value, r"\.0*\s*\z", "")
    return value.try_cast(target_type).alias(name)
