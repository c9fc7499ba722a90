"""Text span helpers using only built-in functions. Spans have a ``kind``, and ``start`` and ``end`` in code points."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
CONTEXT_CHARS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of a non-negative array, using an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(numbers: Column) -> Column:
        powers = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            numbers,
            scan_step,
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with ``start``, ``end``, ``text`` and left context (``before``).

    Matches alternate with the gaps between them, so offsets are the running sum of their lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            return record(
                start=end - F.length(matches[i]),
                end=end,
                text=matches[i],
                before=before,
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_match)

    def split_and_locate(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def filter_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``, preserving order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans merge and take the first's kind."""

    def rebuild_text(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.format_string("[%s]", span["kind"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_span), ""),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            max_ends,
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: rebuild_text(sorted_spans, max_ends, chars),
            ),
        )

    sorted_by_start = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return F.coalesce(
        F.when(F.size(spans) > 0, let(sorted_by_start, redact_sorted)), text
    )
