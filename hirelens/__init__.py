"""Job-market analytics on Apache Spark.

Job postings are ingested from feeds and saved web pages, cleaned, tagged against a skill dictionary
and loaded into a star schema that supports queries on skill demand, pay, employers and how
well a candidate fits the market.
"""

__version__ = "0.2.0"
