"""Secret detection by known patterns and sliding-window entropy, using only built-in Spark functions."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.spans import find_all, let, record


@dataclass(frozen=True)
class SecretPattern:
    """A rule that reports ``regex`` matches as ``kind`` if their ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A rule that reports a run of ``characters`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def run(self) -> str:
        """The regex for candidates: runs of at least ``window`` characters from this class."""
        return f"[{re.escape(self.characters)}]{{{self.window},}}"


@dataclass(frozen=True)
class AllowList:
    """Regexes that suppress high-entropy false positives by matching the candidate or the text just before it."""

    candidates: Sequence[str]
    contexts: Sequence[str]


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Ordered narrowest first. Over 99% of random strings exactly one window long reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.65
    ),
)

ALLOW_LIST = AllowList(
    candidates=(
        # Numbers, single-case words, and identifiers or paths made of words.
        r"^[0-9_/+-]+$",
        r"^[A-Z]?[a-z_/+-]+$",
        r"^[A-Z_/+-]+$",
        r"^(?:[A-Z]?[a-z]{3,}+|[_/+-](?:[0-9]++|[A-Z]?[a-z]++)?+)++[0-9]{0,4}$",
        # UUIDs, placeholders and sequential characters.
        r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"(?i)example|sample|dummy|placeholder|changeme",
        r"(?i)abcdefgh|01234567",
    ),
    contexts=(
        r"(?i)\b(?:commit|revision|checksum|digest|md5|sha-?[0-9]*)\W{1,4}$",
        r";base64,$",
    ),
)


def with_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column of spans, sorted by start and then by rule order. A null text has no spans.

    A candidate not on the ``allow_list`` is reported in full if any of its windows reaches the entropy threshold, so
    padding cannot hide a key. A candidate that fully matches an earlier class is evaluated only by that class.
    Matches of ``patterns`` are never suppressed. Use :func:`hirelens.llm.spans.redact` to redact the spans.
    No shuffle is required.
    """
    text = F.coalesce("text", F.lit(""))
    findings = [
        (pattern.kind, _find_pattern_matches(text, pattern)) for pattern in patterns
    ]
    findings += [
        (
            char_class.kind,
            _find_high_entropy_runs(text, char_class, classes[:i], allow_list),
        )
        for i, char_class in enumerate(classes)
    ]

    def add_rank(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: record(
                start=match["start"], rank=F.lit(rank), end=match["end"]
            ),
        )

    kinds = F.lit([kind for kind, _ in findings])
    ordered = F.sort_array(
        F.concat(
            *[add_rank(rank, matches) for rank, (_, matches) in enumerate(findings)]
        )
    )
    spans = F.transform(
        ordered,
        lambda span: record(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return docs.withColumn("secrets", spans)


def max_window_entropy(candidate: Column, characters: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    A window's entropy is log2(window) - mass / window, where mass is the sum of c * log2(c) over its character
    counts. Each step changes two counts and updates the mass incrementally. The window is initially filled with a
    padding symbol, whose count is stored at index 0.
    """
    masses = [count * math.log2(count or 1) for count in range(window + 2)]
    deltas = F.lit([next_mass - mass for mass, next_mass in zip(masses, masses[1:])])

    def update_count(counts: Column, idx: Column, delta: int) -> Column:
        return F.concat(
            F.slice(counts, 1, idx),
            F.array(counts[idx] + delta),
            F.slice(counts, idx + 2, len(characters)),
        )

    def compute_min_mass(codes: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            def add_incoming(counts: Column) -> Column:
                mass = (
                    acc["mass"] - deltas[counts[outgoing]] + deltas[counts[codes[pos]]]
                )
                min_mass = F.least(acc["least"], F.when(pos >= window - 1, mass))
                return record(
                    counts=update_count(counts, codes[pos], 1),
                    mass=mass,
                    least=min_mass,
                )

            outgoing = F.coalesce(F.get(codes, pos - window), F.lit(0))
            return let(update_count(acc["counts"], outgoing, -1), add_incoming)

        max_mass = F.lit(masses[window])
        initial = record(
            counts=F.array_prepend(F.array_repeat(F.lit(0), len(characters)), window),
            mass=max_mass,
            least=max_mass,
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial, slide_window
        )["least"]

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(characters)),
    )
    return math.log2(window) - let(codes, compute_min_mass) / window


def _find_pattern_matches(text: Column, pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], pattern.regex, pattern.group))
            >= pattern.min_length
        )

    return F.filter(find_all(text, pattern.regex), meets_min_length)


def _find_high_entropy_runs(
    text: Column,
    char_class: CharacterClass,
    narrower_classes: Sequence[CharacterClass],
    allow_list: AllowList,
) -> Column:
    def matches_any(value: Column, regexes: Sequence[str]) -> Column:
        return (
            value.rlike("|".join(f"(?:{regex})" for regex in regexes))
            if regexes
            else F.lit(False)
        )

    def is_secret(match: Column) -> Column:
        excluded = matches_any(
            match["text"],
            [*allow_list.candidates, *(f"^{other.run}$" for other in narrower_classes)],
        )
        excluded |= matches_any(match["before"], allow_list.contexts)
        return ~excluded & (
            max_window_entropy(match["text"], char_class.characters, char_class.window)
            >= char_class.min_bits
        )

    return F.filter(find_all(text, char_class.run), is_secret)
