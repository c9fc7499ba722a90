"""Generate synthetic raw listings at any scale for demos and load tests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.vocabulary import CITIES, DEFAULT_SKILLS, TITLE_RULES

# Each role's percentage of the listings, and its annual salary bands in thousands of euros.
ROLES = {
    "Data Analyst": (40, [(28, 35), (32, 40), (35, 45), (38, 48), (40, 50)]),
    "Data Scientist": (20, [(35, 45), (40, 52), (45, 58), (48, 62), (50, 65)]),
    "Data Engineer": (15, [(35, 45), (40, 55), (45, 60), (50, 65), (52, 70)]),
    "BI Analyst": (15, [(30, 38), (33, 42), (36, 46), (38, 48), (40, 52)]),
    "Business Analyst": (10, [(30, 38), (32, 42), (35, 45), (38, 50), (40, 52)]),
}
PERCENT_WITH_PAY = 60
FIRST_DAY, DAYS = date(2026, 3, 1), 31

TITLE_TEMPLATES = (
    "%s",
    "Junior %s",
    "Senior %s",
    "Graduate %s",
    "%s, Payments",
    "%s, Logistics",
    "%s (Fixed Term)",
)
LOCATION_TEMPLATES = ("%s", "%s city centre", "%s (Hybrid)", "Remote, near %s")
SENIORITIES = ("Entry Level", "Junior", "Associate", "Mid-Level", "Graduate", None)
# Each template takes the title, three distinct tools and a soft skill.
DESCRIPTION_TEMPLATES = (
    "Our next %s will spend most days in %s and %s, with some %s. We value %s.",
    "Wanted: %s. The stack is %s, %s and %s. Bring your %s.",
    "As %s you own the move from %s to %s, and keep %s running meanwhile. It takes %s.",
    "A small team needs a %s. You know %s well and are curious about %s or %s. %s matters here.",
    "%s for a new product. Must have: %s. Nice to have: %s, %s. Show us your %s.",
)


def generate_postings(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate ``num_rows`` raw listings.

    Random values are hashes of the seed and ``src_ord``, so the output does not depend on partitioning.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "src_ord"), F.lit(upper_bound)
        )

    def random_choice(salt: str, options: Sequence) -> Column:
        return F.lit(list(options))[random_int(salt, len(options))]

    def build_role_struct(name: str) -> Column:
        band = random_choice("band", [list(bounds) for bounds in ROLES[name][1]])
        return F.struct(
            F.initcap(random_choice("keyword", TITLE_RULES[name])).alias("title"),
            band.alias("band"),
        )

    tools = [
        name
        for category, names in DEFAULT_SKILLS.items()
        if category != "Soft_Skills"
        for name in names
    ]
    role_name = random_choice(
        "role",
        [name for name, (percentage, _) in ROLES.items() for _ in range(percentage)],
    )
    has_salary = random_int("pay", 100) < PERCENT_WITH_PAY
    title = F.printf(random_choice("title", TITLE_TEMPLATES), "role.title")
    df = spark.range(1, num_rows + 1).toDF("src_ord").withColumn("name", role_name)
    df = df.withColumn(
        "role",
        F.coalesce(
            *[F.when(F.col("name") == name, build_role_struct(name)) for name in ROLES]
        ),
    )
    salary_min, salary_max = (
        F.when(has_salary, F.col("role.band")[i] * 1000) for i in (0, 1)
    )
    columns = {
        "job_title": title,
        "company": F.format_string(
            "Sample Employer %d", random_int("company", max(num_rows // 15, 1)) + 1
        ),
        "location": F.printf(
            random_choice("place", LOCATION_TEMPLATES),
            random_choice("city", CITIES[:5]),
        ),
        "salary_text": F.when(
            has_salary, F.format_string("€%,d - €%,d a year", salary_min, salary_max)
        ),
        "salary_min": salary_min.cast("double"),
        "salary_max": salary_max.cast("double"),
        "seniority": random_choice("seniority", SENIORITIES),
        "description": F.printf(
            random_choice("form", DESCRIPTION_TEMPLATES),
            title,
            *[random_choice(f"tool {slot}", tools[slot::3]) for slot in range(3)],
            random_choice("soft skill", DEFAULT_SKILLS["Soft_Skills"]),
        ),
        "date_posted": F.date_add(
            F.lit(FIRST_DAY), random_int("day", DAYS).cast("int")
        ),
        "url": F.format_string("https://sample.example/jobs/%x", "src_ord"),
        "source": F.lit("sample"),
    }
    return df.withColumns(columns).select("src_ord", *schemas.LISTING.names)
