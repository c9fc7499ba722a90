"""Small test corpora. All words, names and credentials are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hirelens.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiouö", ("l", "n", "ra", "sk")))
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "position",
    "bytes",
    "file",
    "unit",
    "size",
    "count",
    "words",
    "seed",
    "at",
    "toxic",
    "fingerprint",
    "leader",
    "site",
    "hash",
    "lines",
    "removed",
    "chars",
    "turn",
    "range",
    "item_id",
    "page",
    "host",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İstanbul ÄÖÜ straße\u00a0no-break \u2028 日本語 😀 e\u0301\x00\x1f",
    "same text in two rows",
    "same text in two rows",
    "x" * 70_000,
    "again and " * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def build_document_records(
    texts: Iterable[str | None], sources: tuple = ("a", "b", None)
) -> list[tuple]:
    """Build one ``DOCUMENTS_SCHEMA`` record per text, with sequential ids starting at 0."""
    return [
        (
            doc_id,
            text,
            ("en", "de", None, "fr")[doc_id % 4],
            sources[doc_id % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], sources: tuple = ("a", "b", None)
) -> DataFrame:
    return create_local_df(
        spark, build_document_records(texts, sources), DOCUMENTS_SCHEMA
    )


def build_edge_case_records() -> list[tuple]:
    """Build normal and edge-case records, followed by null ids, a duplicate id, a duplicate row and an all-null row."""
    rng = random.Random(7)
    rows = build_document_records(
        [generate_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS
    )
    rows += [
        (None, generate_text(rng, 60), "en", "a", 5),
        (None, generate_text(rng, 60), "en", "a", 5),
    ]
    return [
        *rows,
        (3, generate_text(rng, 60), "en", "b", 1),
        rows[5],
        (None, None, None, None, None),
    ]
