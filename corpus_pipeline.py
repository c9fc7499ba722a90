"""From raw documents to training data: drop toxic texts, near duplicates and benchmark leaks, mix, and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages but the last return unmodified rows and preserve the schema of ``docs``.
Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import decontamination, queries, simhash, toxicity
from hirelens.runtime import materialize, repartition_small_scan
from hirelens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored below 0.5 by a toxicity model trained on the labels in ``sf_dir``. Null is scored as empty text."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs, "doc_id"),
        queries.train_toxicity_model(spark, sf_dir),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap any benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.decontaminate(
        repartition_small_scan(docs, "doc_id"), queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the default source mix, each at most twice and with its original id. Drop texts with no words."""
    return queries.plan_default_mix(docs).rows(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's position, length and checksum.

    File-backed input keeps its row order, so the mixing shuffle is preserved for training. Other input is sorted by id.
    """
    try:
        sort_columns = [
            docs.metadataColumn("_metadata")[name]
            for name in ("file_name", "row_index")
        ]
        docs.select(*sort_columns)
    except AnalysisException:
        sort_columns = ["doc_id"]
    return queries.encode_and_digest(docs, sort_columns, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Token files are written to the new directory ``output_dir``. If it is omitted, they are temporary and last only
    until the application exits.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        docs = materialize(stage(spark, docs, sf_dir, **options), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    args = parser.parse_args(argv)
    result_df = run(build_session(), args.data_dir, args.output_dir)
    doc_count, token_count = result_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(
        f"Wrote {token_count:,} tokens of {doc_count:,} documents to {args.output_dir}"
    )


if __name__ == "__main__":
    main()
