"""Tests for versioned table folders, skill dictionaries and the shared scratch directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hirelens import runtime, schemas
from hirelens.sources import files
from hirelens.sources.dictionary import load_profile, load_skill_dictionary
from hirelens.sources.folders import TableFolder
from tests.support import assert_same_rows, tuples

ID_SCHEMA = schemas.build_schema(id=schemas.LONG)


def test_reads_latest_version_of_each_table(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.publish({"a": spark.range(1), "b": spark.range(2)})
    folder.publish({"b": spark.range(3)})
    assert [folder.read(name, ID_SCHEMA).count() for name in "ab"] == [1, 3]
    assert [path.split("/")[-2:] for path in folder.superseded("b")] == [
        ["v000000001", "b"]
    ]
    assert folder.superseded("a") == []
    assert TableFolder(spark, tmp_path, as_of=1).read("b", ID_SCHEMA).count() == 2


def test_failed_publish_leaves_tables_unchanged(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).filter(
        F.assert_true(F.col("id") < 3, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        folder.publish({"a": spark.range(5), "b": failing_df})
    assert [folder.read(name, ID_SCHEMA).count() for name in "ab"] == [1, 1]

    folder.publish({"b": spark.range(2)})
    assert [folder.read(name, ID_SCHEMA).count() for name in "ab"] == [1, 2]


def test_missing_table_raises(spark, tmp_path):
    assert TableFolder(spark, tmp_path).find("fact_jobs") is None
    with pytest.raises(FileNotFoundError, match="fact_jobs"):
        TableFolder(spark, tmp_path).star()


@pytest.mark.parametrize(
    "output", ["/data/raw", "/data", "/data/raw/out", "file:/data/x/../raw/"]
)
def test_rejects_output_path_overlapping_input(spark, output):
    with pytest.raises(ValueError, match="overlaps"):
        files.require_disjoint_paths(spark, output, None, "/data/raw")


def test_allows_output_path_sharing_name_prefix_with_input(spark):
    files.require_disjoint_paths(spark, "/data/raw_cleaned", "/data/raw")


def test_json_dictionary_preserves_category_and_keyword_order(spark, tmp_path):
    keywords = {"Zeta": ["sql", "c++"], "Empty": [], "Älpha": ["métier", "aws", "sql"]}
    (tmp_path / "skills.json").write_text(
        json.dumps(keywords, indent=2), encoding="utf-8-sig"
    )
    assert_same_rows(
        load_skill_dictionary(spark, str(tmp_path / "skills.json")),
        [
            (1, "sql", "Zeta"),
            (2, "c++", "Zeta"),
            (3, "métier", "Älpha"),
            (4, "aws", "Älpha"),
            (5, "sql", "Älpha"),
        ],
    )


@pytest.mark.parametrize("text", ['{"Tools": ["git", ', '{"Tools": "git"}'])
def test_malformed_json_dictionary_raises(spark, tmp_path, text):
    (tmp_path / "skills.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED"):
        load_skill_dictionary(spark, str(tmp_path / "skills.json")).collect()


def test_loads_default_dictionary_and_profile_without_path(spark):
    dictionary = tuples(load_skill_dictionary(spark))
    assert (len(dictionary), dictionary[0]) == (140, (1, "python", "Programming"))
    assert load_profile(spark).count() == 30


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        runtime.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        runtime.get_shared_dir(spark)
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
