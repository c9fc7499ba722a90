"""Tests that token files match the tokenizer's output for each full text."""

import random
import zlib
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate
from multiprocessing import get_context
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import psutil
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from hirelens.llm import queries, token_files
from hirelens.llm.token_files import (
    TokenLayout,
    TokenSequences,
    digest_token_files,
    write_token_files,
)
from hirelens.llm.tokenizing import Encoder
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, read_parquet_records

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "word",
    "'s",
    "'",
    ".",
    ",",
    "1",
    "#",
    "é",
    "à",
    "😀",
    "日",
    "<|endoftext|>",
    "\x00",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
]


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir) -> str:
    return (tokenizer_dir / "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request, tokenizer_dir) -> Encoder:
    text_encoder = Encoder((tokenizer_dir / request.param).read_text())
    assert text_encoder.cuts_into_pieces == request.param.startswith("byte")
    return text_encoder


def reference_token_ids(tokenizer_json: str, texts, eos_id: int = 2) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def sort_by_doc_id(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )


def reference_digests(
    tokenizer_json: str, rows: list[tuple], eos_id: int = 2
) -> list[tuple]:
    ids_per_doc = reference_token_ids(tokenizer_json, [row[1] for row in rows], eos_id)
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, offset in zip(rows, ids_per_doc, offsets)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_batch_encoding_matches_per_text_encoding(encoder, texts):
    ids, end_offsets = encoder.encode(
        pa.array(["not part of the batch", *texts], pa.string())[1:]
    )
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets)] == [
        *expected,
        [],
    ]


def test_token_files_round_trip_in_doc_id_order(spark, medium, byte_level):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(medium, "documents")
    ]
    assert_same_rows(
        queries.arrow_token_files(spark, medium),
        reference_digests(byte_level, sort_by_doc_id(rows)),
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(
    spark, hard_docs, hard_rows, byte_level, tmp_path, as_on_a_cluster, end_id
):
    output_dir = str(tmp_path / "100% tokens")
    write_token_files(hard_docs, output_dir, byte_level, TokenLayout(end_id, 64, 3))
    assert_same_rows(
        digest_token_files(spark, output_dir),
        reference_digests(byte_level, sort_by_doc_id(hard_rows), end_id),
    )


def test_task_retry_after_write_does_not_duplicate_output(
    spark, byte_level, tmp_path, monkeypatch
):
    original_sequences = token_files._sequences

    def fail_last_batch_on_first_attempt(ids, ends, doc_ids, layout):
        if len(ids) < layout.sequence_length and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return original_sequences(ids, ends, doc_ids, layout)

    monkeypatch.setattr(token_files, "_sequences", fail_last_batch_on_first_attempt)
    texts = [generate_text(random.Random(seed), 50) for seed in range(40)]
    manifest_df = write_token_files(
        documents(spark, texts), str(tmp_path), byte_level, TokenLayout(2, 64, 1)
    )
    assert len(list(tmp_path.glob("*.arrows"))) > manifest_df.count()
    assert_same_rows(
        digest_token_files(spark, str(tmp_path)),
        reference_digests(byte_level, list(enumerate(texts))),
    )


def megabytes_kept_by_tasks(folder: str, tokenizer_json: str, tasks: int) -> float:
    """Return this process's RSS growth in MiB after writing one file per task, like a reused Python worker."""
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=16)) for _ in range(100))
        for _ in range(110)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    process = psutil.Process()
    rss_before = process.memory_info().rss
    with patch.object(TaskContext, "get") as mock_get_context:
        mock_get_context().partitionId.return_value = 0
        for _ in range(tasks):
            (manifest_entry,) = token_files._write_file(
                folder, tokenizer_json, TokenLayout(2), iter([batch])
            )
            assert manifest_entry["documents"].to_pylist() == [len(texts)]
    return (process.memory_info().rss - rss_before) / 2**20


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_reused_worker_does_not_leak_memory(tokenizer_dir, tokenizer, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_growth = pool.submit(
            megabytes_kept_by_tasks,
            str(tmp_path),
            (tokenizer_dir / tokenizer).read_text(),
            20,
        )
    assert rss_growth.result() < 64


def test_random_access_is_zero_copy_and_ignores_orphan_files(
    spark, byte_level, tmp_path
):
    rng = random.Random(1)
    texts = [f"# {generate_text(rng, rng.randrange(80))}" for _ in range(60)]
    manifest = write_token_files(
        documents(spark, texts), str(tmp_path), byte_level, TokenLayout(2, 32, 4)
    ).collect()
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "part-000000-lost.arrows").write_bytes(b"half a file")

    sequences = TokenSequences(tmp_path)
    allocated_before = pa.total_allocated_bytes()
    loaded_sequences = [sequences[i] for i in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in loaded_sequences} == {
        (32, 32, pa.uint16())
    }
    assert sum(mask.false_count > 0 for _, mask in loaded_sequences) <= len(manifest)
    assert [
        token_id
        for ids, mask in loaded_sequences
        for token_id in ids.filter(mask).to_pylist()
    ] == sum(reference_token_ids(byte_level, texts), [])
    assert (
        sum(row.documents for row in manifest)
        == digest_token_files(spark, str(tmp_path)).count()
        == 60
    )
