"""Builders for small test datasets. All data is synthetic, and much of it is deliberately malformed."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from hirelens import schemas
from tests.support import write_parquet_records

NAN, INFINITY = float("nan"), float("inf")

KEYWORDS = [
    ("sql", "Languages"),
    ("python", "Languages"),
    ("c++", "Languages"),
    ("go", "Languages"),
    ("scala", "Languages"),
    (".ne", "Languages"),
    ("sql server", "Stores"),
    ("postgres", "Stores"),
    ("postgresql", "Stores"),
    ("sql", "Stores"),
    ("métier", "Methods"),
    ("a(b)*", "Methods"),
    ("Excel", "Tools"),
    ("git", "Tools"),
    ("github", "Tools"),
    ("データ", "Tools"),
    ("unused", "Tools"),
]
PHRASES = [
    "SQL",
    "PostgreSQL",
    "sql server",
    "mysql",
    "sql_x",
    "égo",
    "go-to",
    "C++",
    "c++17",
    "x.ne",
    ".net",
    "scalable",
    "MÉTIER",
    "a(b)*",
    "Excel",
    "GitHub",
    "git",
    "データ",
    "データ担当",
    "Python",
    '"quoted", twice',
    "back\\slash",
    "line\r\nbreak",
    "🧭",
    "nan",
]
TITLES = [
    "Data Analyst",
    " Data Analyst\t",
    "data analyst",
    "Senior Data Engineer",
    "HTML Engineer",
    "Midwife",
    "Data\xa0Analyst",
    "Jr.  Machine Learning Engineer",
    "Staff MLOps Engineer",
    "BI Developer\u3000",
    "Head of SQL",
    "nan",
    " nan ",
    "",
    None,
]
COMPANIES = ["Hot & Co"] * 5 + [
    "Ärla",
    "ärla",
    'Say "Hi", Ltd',
    "Zed",
    "～",
    "🧭",
    "N/A",
    "",
    " ",
    None,
]
LOCATIONS = [
    "Dublin",
    "Cork or Dublin",
    "Hybrid - Cork",
    "REMOTE",
    "Enniscorthy\x1f",
    "Paris",
    "nan",
    "",
    None,
]
SALARY_TEXTS = [
    "€35,000 - €45,000 a year",
    "€20.50 an hour",
    "EUR 400 a day",
    "€45k",
    "€50,000 p.a.",
    "5. to .5",
    "Free",
    "",
    None,
]
SALARY_BOUNDS = [
    "40000",
    " 52000.5 ",
    "4.8e+04",
    "48,000",
    "48000d",
    "NaN",
    "inf",
    "1e999",
    "1e20",
    "-1",
    "0",
    "1.0005",
    "",
    None,
]
AMOUNTS = [None, None, None, NAN, INFINITY, 0.0, 20.5, 2.5, 1000.0, 64000.0]
PERIODS = ["HOURLY", "Per Month", "BIWEEKLY", "DAILY", "YEARLY", "", None]
EPOCH_MILLIS = [
    1759276800000.0,
    1759363199999.0,
    1759363200000.0,
    -1.0,
    0.0,
    1.7e15,
    -9.3e12,
    NAN,
    -INFINITY,
    None,
]
DATES = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 31),
    date(2025, 3, 15),
    None,
]
SALARIES = [None] * 4 + [
    Decimal(text)
    for text in (
        "0",
        "-5000.5",
        "33",
        "49999.999",
        "50000",
        "62500.5",
        "70000",
        "1944000",
    )
]


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every declared table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet_records(
            data_dir / f"{name}.parquet", schema, tables.get(name, [])
        )
    return str(data_dir)


def build_card_html(title: str, href: str | None = None, salary: str = "") -> str:
    href_attr = f' href="{href}"' if href is not None else ""
    salary_html = (
        f'<div class="salary-snippet-container">{salary}</div>' if salary else ""
    )
    return f'<div class="job_seen_beacon"><h2 class="jobTitle"><a{href_attr}>{title}</a></h2>{salary_html}</div>'


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, skewed keys, unordered 64-bit ids and orphaned foreign keys."""
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        return rng.sample(range(-(2**61), 2**61), count)

    def generate_records(id_column: str, count: int, **choices) -> list[dict]:
        return [
            {id_column: record_id}
            | {name: rng.choice(values) for name, values in choices.items()}
            for record_id in generate_ids(count)
        ]

    texts = [" ".join(rng.choices(PHRASES, k=rng.randint(1, 6))) for _ in range(60)]
    texts += [
        None,
        "",
        " \n",
        "nan",
        "🧭" * 1996 + " github and python",
        "x" * 2100 + " sql",
    ] * 3
    feed_ids = ["1"] * 4 + [str(i) for i in range(2, 12)] + ["", None]
    salary_choices = {
        "min_salary": AMOUNTS,
        "max_salary": AMOUNTS,
        "med_salary": AMOUNTS,
        "pay_period": PERIODS,
    }
    listing_choices = {
        "job_title": TITLES,
        "company": COMPANIES,
        "location": LOCATIONS,
        "description": texts,
        "date_posted": DATES,
    }
    urls = [f"https://board.example/{i}" for i in range(150)] + ["", None] * 20

    jobs = generate_records(
        "job_id",
        160,
        **listing_choices,
        job_category=[
            "Data Analyst",
            "Data Analyst",
            "Data Engineer",
            "Other",
            "Other",
            "BI Analyst",
        ],
        city=["Dublin", "Cork", "Other"],
        work_model=["On-site", "Remote"],
        seniority=["Junior", "Mid-Level", "Mid-level", "Not Specified"],
        salary_min=SALARIES,
        salary_max=SALARIES,
        salary_avg=SALARIES,
        source=["job_board", "postings_feed"],
    )
    skill_names = [*dict(KEYWORDS), "retired"]
    skills = [
        {
            "skill_id": skill_id,
            "skill_name": name,
            "skill_category": dict(KEYWORDS).get(name, "Old"),
        }
        for skill_id, name in zip(generate_ids(len(skill_names)), skill_names)
        if name != "git"
    ]
    skill_ids = [
        skill["skill_id"] for skill in skills if skill["skill_name"] != "unused"
    ] + [404]
    job_skills = [
        {"job_id": job_id, "skill_id": skill_id}
        for job_id in [job["job_id"] for job in jobs] + [404, 405]
        for skill_id in {
            *rng.choices(
                skill_ids, range(len(skill_ids), 0, -1), k=rng.choice([0, 1, 3, 5, 12])
            )
        }
    ]
    raw_skill_names = [*skill_names, "SQL", " python", "beekeeping", None]
    cards = [build_card_html(f"Role {i % 5}", f"/job/{i % 7}") for i in range(20)] + [
        build_card_html("No link"),
        build_card_html(" ", "/x"),
    ]
    return {
        "postings": generate_records(
            "src_ord",
            200,
            job_id=feed_ids,
            title=TITLES,
            company_name=COMPANIES,
            location=LOCATIONS,
            description=texts,
            listed_time=EPOCH_MILLIS,
            **salary_choices,
        ),
        "posting_salaries": generate_records(
            "salary_ord",
            24,
            job_id=feed_ids,
            compensation_type=["BASE_SALARY"] * 3 + ["base_salary", None],
            **salary_choices,
        ),
        "salary_survey": generate_records(
            "src_ord",
            60,
            work_year=[2024, 1000, 9999, 24, 20244, None],
            job_title=TITLES,
            job_category=["100%s", None],
            salary_in_usd=[120000, 95001, 0, -5, None],
            experience_level=["Senior", None],
            company_location=["Spain", None],
        ),
        "result_pages": generate_records(
            "page_id",
            24,
            url=["https://board.example/search"],
            html=["".join(rng.choices(cards, k=5)) for _ in range(8)]
            + [None, "", "<div><p>No cards"],
            fetched_at=[datetime(2025, 10, day, tzinfo=UTC) for day in (1, 2, 3)]
            + [None],
        ),
        "jobs_raw": generate_records(
            "src_ord",
            240,
            **listing_choices,
            salary_text=SALARY_TEXTS,
            salary_min=SALARY_BOUNDS,
            salary_max=SALARY_BOUNDS,
            seniority=["Associate", " ", "", None, None],
            url=urls,
            source=["job_board", "postings_feed"],
        ),
        "skill_keywords": [
            {"dict_ord": ordinal, "skill_name": name, "skill_category": category}
            for ordinal, (name, category) in zip(generate_ids(len(KEYWORDS)), KEYWORDS)
        ],
        "profile_skills": [
            {"skill_name": name}
            for name in ("sql", "sql", "go", "unused", "Python", "beekeeping", None)
        ],
        "candidate_skills": [{"candidate_id": 99}]
        + [
            {
                "candidate_id": rng.randrange(-4, 8),
                "skill_name": rng.choice(raw_skill_names),
            }
            for _ in range(70)
        ],
        "fact_jobs": jobs,
        "dim_skills": skills,
        "job_skills": job_skills,
        "staged_job_skills": rng.choices(job_skills, k=10)
        + [
            {
                "job_id": rng.choice([job["job_id"] for job in jobs[:6]] + [7, None]),
                "skill_id": rng.choice([*skill_ids[-6:], None]),
            }
            for _ in range(80)
        ],
    }


def build_five_job_tables() -> dict[str, list[dict]]:
    """Build a star schema small enough to verify every report by hand."""
    columns = (
        "job_id",
        "job_category",
        "company",
        "city",
        "salary_min",
        "salary_max",
        "salary_avg",
        "description",
    )
    jobs = [
        dict(
            zip(columns, row),
            job_title=f"Job {row[0]}",
            work_model="On-site",
            seniority="Junior",
            source="job_board",
        )
        for row in (
            (1, "Data Analyst", "A", "Dublin", 40000, 60000, 50000, "sql excel"),
            (2, "Data Analyst", "A", "Cork", None, None, None, "sql tableau reporting"),
            (
                3,
                "Data Engineer",
                "B",
                "Dublin",
                80000,
                100000,
                90000,
                "sql python scala kafka aws",
            ),
            (4, "Data Engineer", None, "Dublin", 70000, None, 70000, "python"),
            (5, "Other", "C", "Other", None, None, None, ""),
        )
    ]
    skill_names = list(
        dict.fromkeys(name for job in jobs for name in job["description"].split())
    )
    return {
        "fact_jobs": jobs,
        "dim_skills": [
            {"skill_id": skill_id, "skill_name": name, "skill_category": "Tools"}
            for skill_id, name in enumerate(skill_names, 1)
        ],
        "job_skills": [
            {"job_id": job["job_id"], "skill_id": skill_names.index(name) + 1}
            for job in jobs
            for name in job["description"].split()
        ],
        "profile_skills": [
            {"skill_name": name} for name in ("sql", "python", "excel", "docker")
        ],
    }
