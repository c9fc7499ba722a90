"""PII detection: regexes for fixed formats, and a skip-chain CRF for names, addresses and numbers.

A name is often recognisable in only one place, such as after "Dear" or in an email address. Skip edges link each
later mention of a word to its first, at any distance, so all mentions in a document get the same label.
Every word is a token, regardless of case or script; case is only a feature for the CRF.
"""

import re
import string
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from hirelens.llm.documents import document_key, slice_by_bytes
from hirelens.llm.personal_examples import Example, Span, planted_examples
from hirelens.llm.skip_chain import Field, TokenGraph
from hirelens.llm.spans import SPANS_SCHEMA
from hirelens.operators.sampling import sample_exact

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", "name", "address", "number")
TRAINING_EXAMPLES = 800
EXCERPT_CHARS = 300
# Features that occur in fewer examples than this are dropped to avoid overfitting.
MIN_FEATURE_COUNT = 10
# Small enough for each batch's arrays to fit in the CPU cache.
TEXT_BYTES_PER_STEP = 1 << 18

# A match is valid only if its capture group participates. Otherwise the regex just consumes a run in which no match
# can start, so a long run is scanned once instead of once per character.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"([0-9](?:[\x20-]?[0-9])++)")
PHONE = re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])")
DIGIT = re.compile("[0-9]")

CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))
MARKS = "".join(
    mark for mark in map(chr, range(0x10000)) if unicodedata.category(mark)[0] == "M"
)
LETTER = rf"[\w{MARKS}]"
# Matches any word. "O'Hara" and "Anne-Marie" are single tokens; "d'Orla", "ex-Orla" and "Orla's" split off "Orla".
TOKEN = (
    rf"[{CAPITALS}0-9]{LETTER}*+(?:-{LETTER}++|['’][{CAPITALS}]{LETTER}*+)*+"
    rf"|(?:o['’])?{LETTER}++(?:-(?![{CAPITALS}0-9]){LETTER}++)*+"
)
# Matches a token and the plain words before it, each followed by an optional comma or full stop and a space.
# Splitting a phrase on spaces is much cheaper than one regex match per word.
PHRASE = re.compile(rf"((?:\w++[,.]?+\x20(?=\w))*+(?:{TOKEN}))")
LOWER, CAPITALISED, UPPER, CASELESS, NUMERIC = range(1, 6)


def pattern_spans(text: str) -> list[Span]:
    """Return the spans of email addresses, IP addresses, card numbers and phone numbers, ordered by kind and start."""
    detectors = [("email", EMAIL, bool)] if "@" in text else []
    if any(digit in text for digit in string.digits):
        detectors += [
            ("ip", IP, _is_valid_ip),
            ("card", CARD, _is_valid_card_number),
            ("phone", PHONE, _is_valid_phone),
        ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its vocabulary of ``known`` feature hashes. Feature ids start at 1; 0 is out of vocabulary."""

    known: np.ndarray
    field: Field

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on texts annotated with spans of the kinds in ``LABELS``."""
        texts = [text for text, _ in examples]
        graph, positions = _build_token_graph(texts, list(map(pattern_spans, texts)))
        features_by_text = np.split(
            graph.features, np.flatnonzero(np.diff(positions[:, 0])) + 1, axis=1
        )
        hashes, counts = np.unique(
            np.concatenate(list(map(np.unique, features_by_text))), return_counts=True
        )
        vocab = hashes[counts >= MIN_FEATURE_COUNT]
        labels = [
            next(
                (
                    LABELS.index(kind)
                    for kind, start, end in examples[text_id][1]
                    if start <= token_start < end
                ),
                0,
            )
            for text_id, token_start, _ in positions.tolist()
        ]
        return cls(
            vocab,
            Field.fit(
                _index_features(graph, vocab),
                np.array(labels, int),
                len(LABELS),
                len(vocab) + 1,
            ),
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans by kind and start: regex spans first, then CRF spans, which overlap no others."""
        spans_by_text = list(map(pattern_spans, texts))
        graph, positions = _build_token_graph(texts, spans_by_text)
        labels = self.field.propagate(
            _index_features(graph, self.known), count_pairs=False
        )[0].argmax(axis=0)
        continues_span = np.zeros(len(labels), bool)
        prev_tokens, next_tokens = graph.edges[0]
        continues_span[next_tokens] = labels[prev_tokens] == labels[next_tokens]
        for token in np.flatnonzero(labels).tolist():
            text_id, start, end = positions[token].tolist()
            if continues_span[token]:
                _, start, _ = spans_by_text[text_id].pop()
            spans_by_text[text_id].append((LABELS[labels[token]], start, end))
        return [
            sorted(spans, key=lambda span: (PATTERN_KINDS + LABELS).index(span[0]))
            for spans in spans_by_text
        ]


def train_tagger(
    docs: DataFrame,
    examples: int = TRAINING_EXAMPLES,
    seed: int = 42,
    excerpt_chars: int | None = EXCERPT_CHARS,
) -> Tagger:
    """Train a tagger without annotations, on ``examples`` texts that mix synthetic PII with corpus text.

    The corpus text comes from a seeded sample of at most ``examples`` documents: one excerpt of ``excerpt_chars``
    characters per document, or the full text if that is None. It teaches the tagger which words are common
    in this corpus. If annotated texts are available, use :meth:`Tagger.fit` instead.
    """
    excerpt = F.col("text")
    if excerpt_chars is not None:
        if excerpt_chars < 1:
            raise ValueError("An excerpt has at least one character")
        start = f"int(pmod(xxhash64({seed}, text), greatest(length(text) - {excerpt_chars}, 1))) + 1"
        excerpt = F.expr(f"substring(text, {start}, {excerpt_chars})")
    # Sampling a row also selects all its duplicates, so deduplicate afterwards.
    sample = (
        sample_exact(docs.select(document_key(), "text"), examples, ["key"], seed)
        .select(excerpt)
        .distinct()
    )
    lines = sorted(
        line for (text,) in sample.collect() for line in (text or "").splitlines()
    )
    # Corpus lines are labelled as non-PII, so drop those with long numbers, which may well be PII.
    return Tagger.fit(
        planted_examples(
            [line for line in lines if not re.search("[0-9]{5}", line)], examples, seed
        )
    )


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` column with the spans from :meth:`Tagger.tag`. A null text has no spans.

    Each document is tagged as a single graph, regardless of length. Use :func:`hirelens.llm.spans.redact` to
    redact the spans. No shuffle is required.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    def tag(texts: pa.Array) -> pa.Array:
        batches = (
            texts[chunk].fill_null("").to_pylist()
            for chunk in slice_by_bytes(texts, TEXT_BYTES_PER_STEP)
        )
        return pa.array(
            [spans for batch in batches for spans in tagger.tag(batch)], arrow_type
        )

    return docs.withColumn("personal_data", F.arrow_udf(tag, SPANS_SCHEMA)("text"))


def _is_valid_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_valid_card_number(found: str) -> bool:
    digits = list(map(int, reversed(DIGIT.findall(found))))
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 8 <= len(DIGIT.findall(found)) <= 15


def _build_token_graph(
    texts: Sequence[str], regex_spans: Sequence[Sequence[Span]]
) -> tuple[TokenGraph, np.ndarray]:
    """Return the graph of all tokens outside ``regex_spans``, and each token's text index, start and end.

    Features are hashed. Context stops at line boundaries and no edge crosses texts, so results do not depend on
    batching. Python-level processing covers only the distinct words and the distinct gaps between them.
    """
    words, word_ids, gaps, gap_ids = _tokenize_with_gaps("\n".join(["", *texts, ""]))
    lengths = pc.utf8_length(words).to_numpy()[word_ids]
    ends = np.cumsum(np.array(list(map(len, gaps)))[gap_ids[:-1]] + lengths)
    starts = ends - lengths
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_ids = np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(offsets)))

    masked = np.zeros(len(word_ids), bool)
    email_text_ids = []
    email_parts = []
    for text_id, spans in enumerate(regex_spans):
        for kind, start, end in spans:
            masked[
                ends.searchsorted(offsets[text_id] + start + 1) : starts.searchsorted(
                    offsets[text_id] + end
                )
            ] = True
            parts = re.findall(
                "[a-z]+", texts[text_id][start:end].partition("@")[0].lower()
            )
            if kind == "email" and len(parts) > 1:
                email_text_ids += [text_id] * len(parts)
                email_parts += parts

    # The first and last gaps contain a newline, so context never wraps around the ends of the array.
    same_line = np.array(["\n" not in gap for gap in gaps])[gap_ids[:-1]]
    after_space = np.array([gap == " " for gap in gaps])[gap_ids[:-1]]
    case, shape, form = (feature[word_ids] for feature in _extract_word_features(words))
    mention_keys = _combine_hashes(text_ids, form)
    group_ids = pa.array(mention_keys).dictionary_encode().indices.to_numpy()
    is_lower = (case == LOWER) & ~masked
    # Capitalisation is a weak signal at the start of a sentence.
    is_capital = ((case == CAPITALISED) | (case == UPPER)) & after_space & ~masked
    has_other_case = (
        np.where(
            is_lower,
            np.bincount(group_ids, is_capital)[group_ids],
            np.bincount(group_ids, is_lower)[group_ids],
        )
        > 0
    )
    in_email = (
        _lookup_feature_ids(
            mention_keys,
            _combine_hashes(np.array(email_text_ids, int), _hash_strings(email_parts)),
        )
        > 0
    )

    left_punct = _hash_strings([gap.rpartition("\n")[2].strip() for gap in gaps])[
        gap_ids[:-1]
    ]
    right_punct = _hash_strings([gap.partition("\n")[0].strip() for gap in gaps])[
        gap_ids[1:]
    ]
    prev_form = np.roll(form, 1) * same_line
    is_numeric = case == NUMERIC
    adjacent = after_space & ~np.roll(masked, 1)
    repeats_prev = adjacent & (word_ids == np.roll(word_ids, 1))
    line_hashes = np.add.reduceat(mention_keys, np.flatnonzero(~same_line))
    _, line_ids, line_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    in_duplicate_line = (line_counts[line_ids] > 1)[np.cumsum(~same_line) - 1]
    cue = _combine_hashes(left_punct, prev_form)
    bigram_cue = _combine_hashes(cue, np.roll(prev_form, 1) * same_line)
    same_case = after_space & (case == np.roll(case, 1))
    features = (
        (case, shape),
        (case, has_other_case),
        (in_email, repeats_prev, in_duplicate_line),
        (form * ~repeats_prev,),
        (is_numeric, cue * ~repeats_prev),
        (is_numeric, bigram_cue),
        # Without capitalisation, distance from the cue is the only signal for where a name ends.
        (is_numeric, np.roll(cue, 1) * same_case),
        (is_numeric, np.roll(bigram_cue, 1) * after_space),
        (np.roll(bigram_cue, 2) * np.roll(same_line, 1) * same_case,),
        (is_numeric, right_punct, np.roll(form * after_space, -1)),
        (case, np.roll(case, 1) * after_space, np.roll(case * after_space, -1)),
    )
    features = np.array(
        [_combine_hashes(*parts, slot)[~masked] for slot, parts in enumerate(features)]
    )

    # Do not link tokens that repeat the previous one: such short cycles make belief propagation self-reinforcing.
    linked = np.flatnonzero(~masked & ~repeats_prev)
    first_mention = np.full(len(word_ids), len(word_ids))
    np.minimum.at(first_mention, group_ids[linked], linked)
    chain_dst = linked[adjacent[linked]]
    skip_dst = linked[first_mention[group_ids[linked]] != linked]
    node_ids = np.cumsum(~masked) - 1
    edges = (
        node_ids[np.stack([chain_dst - 1, chain_dst])],
        node_ids[np.stack([first_mention[group_ids[skip_dst]], skip_dst])],
    )
    positions = np.column_stack(
        [text_ids, starts - offsets[text_ids], ends - offsets[text_ids]]
    )
    return TokenGraph(features, edges, pooled=(1,)), positions[~masked]


def _tokenize_with_gaps(
    text: str,
) -> tuple[pa.Array, np.ndarray, list[str], np.ndarray]:
    """Tokenize ``text`` and return a dictionary and indices for its tokens, then the same for the gaps around them."""
    segments = PHRASE.split(text)
    phrases = pc.split_pattern(pa.array(segments[1::2], pa.large_string()), " ")
    gaps, phrase_gap_ids = _dictionary_encode(
        pa.array(segments[::2], pa.large_string())
    )
    punct_masks = [
        pc.ends_with(phrases.values, punct).to_numpy(zero_copy_only=False)
        for punct in ",."
    ]
    gap_ids = len(gaps) + np.append(0, np.select(punct_masks, [1, 2]))
    gap_ids[phrases.offsets.to_numpy()] = phrase_gap_ids
    return (
        *_dictionary_encode(pc.ascii_rtrim(phrases.values, ",.")),
        [*gaps.to_pylist(), " ", ", ", ". "],
        gap_ids,
    )


def _extract_word_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's case category, shape hash and case-folded form hash."""
    strings = words.to_numpy(zero_copy_only=False)
    is_lower_alpha = np.fromiter(map(str.islower, strings), bool) & pc.utf8_is_alpha(
        words
    ).to_numpy(zero_copy_only=False)
    case = np.full(len(words), LOWER, np.uint8)
    case[~is_lower_alpha] = list(map(_case, strings[~is_lower_alpha]))
    shape = np.where(
        pc.utf8_length(words).to_numpy() > 2, *_hash_strings(["long", "short"])
    )
    shape[case == NUMERIC] = _hash_strings(map(_number_shape, strings[case == NUMERIC]))
    # Words never contain spaces, so they can be joined and case-folded in a single call.
    forms = " ".join(strings).casefold().replace("-", "").encode().split()
    return case, shape, np.fromiter(map(xxh3_64_intdigest, forms), np.uint64)


def _case(word: str) -> int:
    if not word.isalpha() and DIGIT.search(word):
        return NUMERIC
    return (
        LOWER
        if word.islower()
        else (
            UPPER
            if word.isupper()
            else CASELESS if word == word.lower() else CAPITALISED
        )
    )


def _number_shape(word: str) -> str:
    return f"{len(word)} {word.count('-')} {word.replace('-', '').isdigit()} {word[0].islower()}"


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ``values`` and each value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(int)


def _hash_strings(values: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, values)), np.uint64)


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine ``parts`` element-wise into hashes that are deterministic across processes."""
    combined = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        combined += np.asarray(part).astype(np.uint64, copy=False)
        combined *= 0x9E3779B97F4A7C15
    return combined ^ (combined >> 32)


def _lookup_feature_ids(hashes: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each hash's 1-based index in ``vocab``, or 0 if it is absent."""
    indices = pc.index_in(pa.array(hashes.ravel()), pa.array(vocab)).fill_null(-1)
    return indices.to_numpy().reshape(hashes.shape) + 1


def _index_features(graph: TokenGraph, vocab: np.ndarray) -> TokenGraph:
    return replace(graph, features=_lookup_feature_ids(graph.features, vocab))
