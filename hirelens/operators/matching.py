"""Finding dictionary keywords in text.

Built-in expressions would scan each text once per keyword. An Aho-Corasick automaton in an Arrow UDF
scans it once for all of them, overlapping ones included, so the cost does not grow with the dictionary.

A keyword is taken literally and looked for in the whole lower-cased text, under two rules. Word
characters are Unicode letters, digits and the underscore.

* ``by_default``: a keyword matches anywhere, also inside a word. One of at most three characters also
  needs a word boundary at both ends, which is a place with a word character on exactly one side.
* ``whole_word``: no word character may stand directly before or after it, whatever its length.

So 'scalable' names 'scala' only by default, and 'c++ and' names 'c++' only as a whole word. Blank text
names nothing, and an empty keyword is never found.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from hirelens import schemas
from hirelens.operators.bounded import broadcast_in_parts
from hirelens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SHORT_KEYWORD_MAX_LENGTH = 3
KEYWORDS_PER_PASS = 200_000

BY_DEFAULT, WHOLE_WORD = 1, 2
HITS_SCHEMA = ArrayType(
    schemas.build_schema(
        schemas.SKILL_KEYWORDS, by_default=BooleanType(), whole_word=BooleanType()
    )
)


def dedup_keywords(dictionary: DataFrame) -> DataFrame:
    """One entry per keyword: a name listed twice keeps its first position and that category."""
    firsts = dictionary.groupBy("skill_name").agg(
        F.min("dict_ord").alias("dict_ord"),
        F.min_by("skill_category", "dict_ord").alias("skill_category"),
    )
    return firsts.select(*schemas.SKILL_KEYWORDS.names)


def filter_hits_by_rule(hits: str, whole_word: bool = False) -> Column:
    """The hits in a column of :meth:`KeywordMatcher.search` that count under one of the two rules."""
    return F.expr(
        f"filter({hits}, hit -> hit.{'whole_word' if whole_word else 'by_default'})"
    )


class KeywordMatcher:
    """A dictionary, broadcast once and ready to be searched for in any number of tables."""

    def __init__(
        self, dictionary: DataFrame, keywords_per_pass: int = KEYWORDS_PER_PASS
    ):
        parts = broadcast_in_parts(
            dedup_keywords(dictionary), "dict_ord", keywords_per_pass
        )
        self._passes = [_make_keyword_udf(part) for part in parts]

    def search(self, rows: DataFrame, key: str, **texts: Column) -> DataFrame:
        """The unique ``key`` of each row, and a column of hits for each of the named ``texts``.

        Hits are the entries found under either rule, once each and in dictionary order, with the
        flags ``by_default`` and ``whole_word``. They are null for null text.
        """
        passes = [
            rows.select(key, *[find(text).alias(n) for n, text in texts.items()])
            for find in self._passes
        ]
        if len(passes) == 1:
            return passes[0]
        merged = [
            F.when(F.count(n) > 0, F.sort_array(F.flatten(F.collect_list(n)))).alias(n)
            for n in texts
        ]
        return reduce(DataFrame.union, passes).groupBy(key).agg(*merged)


def _make_keyword_udf(part: Broadcast) -> Callable[[Column], Column]:
    automaton = None

    @F.arrow_udf(HITS_SCHEMA)
    def find_keywords(texts: pa.Array) -> pa.Array:
        nonlocal automaton
        if automaton is None:
            automaton = _build_automaton(part.value["skill_name"].to_pylist())
        scans = [
            _scan(automaton, text) for text in texts.to_numpy(zero_copy_only=False)
        ]
        return _hits_to_arrow(scans, part.value, texts.is_null())

    # Without the mark, a filter on the result is pushed below the call and scans each text again.
    return find_keywords.asNondeterministic()


def _is_word_char(character: str) -> bool:
    return character.isalnum() or character == "_"


def _build_automaton(keywords: list[str]) -> Automaton:
    """Maps each keyword to its index, its length and the rules it passes, by what surrounds it."""
    automaton = Automaton()
    for index, keyword in enumerate(keywords):
        if keyword:
            verdicts = [
                [
                    _compute_match_flags(keyword, before, after)
                    for after in (False, True)
                ]
                for before in (False, True)
            ]
            automaton.add_word(keyword, (index, len(keyword), verdicts))
    automaton.make_automaton()
    return automaton


def _compute_match_flags(keyword: str, word_before: bool, word_after: bool) -> int:
    bounded = word_before != _is_word_char(keyword[0]) and word_after != _is_word_char(
        keyword[-1]
    )
    by_default = BY_DEFAULT if bounded or len(keyword) > SHORT_KEYWORD_MAX_LENGTH else 0
    return by_default | (0 if word_before or word_after else WHOLE_WORD)


def _scan(automaton: Automaton, text: str | None) -> dict[int, int]:
    """The rules that each keyword passes somewhere in ``text``, by the keyword's index."""
    found = {}
    if text and len(automaton) and not text.isspace():
        text = text.lower()
        padded = f" {text} "
        for end, (index, length, verdicts) in automaton.iter(text):
            if verdict := verdicts[_is_word_char(padded[end + 1 - length])][
                _is_word_char(padded[end + 2])
            ]:
                found[index] = found.get(index, 0) | verdict
    return found


def _hits_to_arrow(
    scans: list[dict[int, int]], entries: pa.Table, is_null: pa.Array
) -> pa.Array:
    sizes = np.fromiter(map(len, scans), np.int64, len(scans))
    indexes = np.fromiter((index for found in scans for index in found), np.int64)
    verdicts = np.fromiter(
        (verdict for found in scans for verdict in found.values()), np.int8
    )
    order = np.lexsort(
        (
            entries["dict_ord"].to_numpy()[indexes],
            np.repeat(np.arange(len(scans)), sizes),
        )
    )
    fields = [
        column.take(indexes[order]).combine_chunks() for column in entries.columns
    ]
    flags = [pa.array(verdicts[order] & rule > 0) for rule in (BY_DEFAULT, WHOLE_WORD)]
    hits = pa.StructArray.from_arrays(
        fields + flags, [*entries.column_names, "by_default", "whole_word"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, sizes.cumsum()), pa.int32()), hits, mask=is_null
    )
