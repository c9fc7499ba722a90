"""Default keyword lists and conversion rates. Every operator that uses one also accepts an override."""

from collections.abc import Mapping, Sequence

# Ordered rules: the first label with a keyword that is a substring of the lowercased text is assigned.
KeywordRules = Mapping[str, Sequence[str]]

# A posting is a data role if its title contains one of these keywords.
DATA_ROLE_KEYWORDS = (
    "data",
    "analytics",
    "business intelligence",
    "bi analyst",
    "bi developer",
    "machine learning",
    "ml engineer",
    "etl",
    "reporting analyst",
    "power bi",
    "tableau",
)

# Title keywords by job category.
TITLE_RULES: KeywordRules = {
    "Data Analyst": (
        "data analyst",
        "analyst data",
        "analytics analyst",
        "reporting analyst",
    ),
    "Data Scientist": (
        "data scientist",
        "data science",
        "machine learning engineer",
        "ml engineer",
    ),
    "Data Engineer": ("data engineer", "etl developer", "data pipeline"),
    "BI Analyst": (
        "bi analyst",
        "business intelligence analyst",
        "bi developer",
        "tableau analyst",
    ),
    "Business Analyst": ("business analyst",),
    "Analytics Engineer": ("analytics engineer", "analytical engineer"),
    "ML Engineer": ("mlops engineer", "ai engineer"),
}

# Title keywords by seniority level.
SENIORITY_RULES: KeywordRules = {
    "Junior": ("junior", "jr", "entry", "grad"),
    "Senior": ("senior", "sr", "lead", "principal", "staff"),
    "Mid-Level": ("mid", "intermediate"),
}

# Names to match against the location text, in priority order.
CITIES = (
    "Dublin",
    "Cork",
    "Galway",
    "Limerick",
    "Waterford",
    "Belfast",
    "Kilkenny",
    "Athlone",
    "Dundalk",
    "Drogheda",
    "Wexford",
    "Sligo",
    "Letterkenny",
    "Ennis",
    "Tralee",
    "Carlow",
    "Remote",
    "Hybrid",
)
CITY_RULES: KeywordRules = {city: (city.lower(),) for city in CITIES}
WORK_MODEL_RULES: KeywordRules = {"Remote": ("remote",), "Hybrid": ("hybrid",)}

# Fallback labels for rows that match no rule.
OTHER = "Other"
UNKNOWN_CITY = "Unknown"
ON_SITE = "On-site"
UNSPECIFIED_SENIORITY = "Not Specified"

# Pay periods per year, keyed by period name. Daily rates appear in free text but not in feeds.
FEED_PERIODS_PER_YEAR = {"HOUR": 2080, "MONTH": 12, "WEEK": 52}
TEXT_PERIODS_PER_YEAR = {"hour": 2080, "day": 260, "month": 12, "week": 52}

# Default skill dictionary: keywords by category.
DEFAULT_SKILLS: KeywordRules = {
    "Programming": (
        "python",
        "r programming",
        "sql",
        "java",
        "scala",
        "bash",
        "shell",
        "javascript",
        "typescript",
        "c++",
        "go",
        "rust",
        "sas",
        "matlab",
        "julia",
    ),
    "Visualization": (
        "power bi",
        "powerbi",
        "tableau",
        "looker",
        "matplotlib",
        "plotly",
        "seaborn",
        "d3.js",
        "qlik",
        "grafana",
        "metabase",
        "superset",
    ),
    "Data Engineering": (
        "airflow",
        "apache airflow",
        "dbt",
        "spark",
        "pyspark",
        "kafka",
        "etl",
        "elt",
        "data pipeline",
        "data warehouse",
        "data lake",
        "databricks",
        "fivetran",
        "prefect",
        "dagster",
        "nifi",
    ),
    "Cloud": (
        "aws",
        "amazon web services",
        "azure",
        "gcp",
        "google cloud",
        "bigquery",
        "redshift",
        "snowflake",
        "s3",
        "glue",
        "lambda",
        "cloud functions",
        "cloud run",
        "emr",
        "athena",
        "synapse",
    ),
    "ML_AI": (
        "machine learning",
        "deep learning",
        "nlp",
        "natural language processing",
        "tensorflow",
        "pytorch",
        "scikit-learn",
        "xgboost",
        "lightgbm",
        "computer vision",
        "neural network",
        "random forest",
        "regression",
        "classification",
        "clustering",
        "recommendation",
        "llm",
        "generative ai",
        "mlflow",
        "mlops",
        "feature engineering",
    ),
    "Databases": (
        "postgresql",
        "postgres",
        "mysql",
        "mongodb",
        "redis",
        "elasticsearch",
        "duckdb",
        "sqlite",
        "oracle",
        "sql server",
        "cassandra",
        "dynamodb",
        "neo4j",
        "cosmos db",
    ),
    "Tools": (
        "excel",
        "git",
        "github",
        "docker",
        "kubernetes",
        "jira",
        "confluence",
        "notion",
        "slack",
        "linux",
        "ci/cd",
        "github actions",
        "terraform",
        "ansible",
    ),
    "Data_Analysis": (
        "pandas",
        "numpy",
        "scipy",
        "statsmodels",
        "statistics",
        "a/b testing",
        "hypothesis testing",
        "eda",
        "exploratory data analysis",
        "data cleaning",
        "data wrangling",
        "data modeling",
        "data quality",
    ),
    "BI_Analytics": (
        "kpi",
        "dashboard",
        "reporting",
        "business intelligence",
        "data storytelling",
        "google analytics",
        "mixpanel",
        "amplitude",
        "segment",
    ),
    "Soft_Skills": (
        "communication",
        "stakeholder management",
        "problem solving",
        "critical thinking",
        "teamwork",
        "collaboration",
        "agile",
        "scrum",
        "presentation",
        "cross-functional",
    ),
}

# Default candidate skills, used when no profile is provided.
DEFAULT_PROFILE = (
    "python",
    "sql",
    "pandas",
    "numpy",
    "docker",
    "fastapi",
    "git",
    "github",
    "machine learning",
    "scikit-learn",
    "nlp",
    "feature engineering",
    "data cleaning",
    "data pipeline",
    "etl",
    "bigquery",
    "gcp",
    "google cloud",
    "streamlit",
    "mlflow",
    "dbt",
    "excel",
    "data quality",
    "exploratory data analysis",
    "data visualization",
    "github actions",
    "communication",
    "collaboration",
    "teamwork",
    "power bi",
)
