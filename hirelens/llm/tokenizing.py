"""Batch encoding of texts into token ids with the ``tokenizers`` library."""

import json
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Each cached piece takes about 150 bytes.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 64
PIECES_PER_CALL = 256
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_PREFIX_BYTES = b"\xc2\x80\x81\x9a"
SPACE_BYTE = 0x20
# A piece may start at whitespace (GAPS) after any word, or at punctuation (MARKS) after a letter.
GAPS, MARKS = b" \n", b".,;:!?"


class Encoder:
    """Encodes whole texts to the same ids as the tokenizer, without truncation or padding.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it. For these, texts
    are pre-tokenized at those boundaries and each distinct piece is encoded only once, which is several times
    faster. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, so every task would leak one in a reused worker.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.remembered: dict[bytes, bytes] = {}
        config = json.loads(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.cuts_into_pieces = _supports_pretokenization(
            config
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        # A byte-level token has one character per byte, so its string length is its byte length.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset. Null texts produce no ids."""
        texts = texts.fill_null("")
        if not self.cuts_into_pieces:
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
                list(map(len, ids)), dtype=np.int64
            )

        pieces, cumulative_counts = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        packed = pa.array(
            self._packed_ids(dict_encoded.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        _, offsets, ids = packed.take(dict_encoded.indices).buffers()
        ends = (
            np.frombuffer(offsets, np.int64)[cumulative_counts] // np.uint32().itemsize
        )
        return np.frombuffer(ids, np.uint32, ends.max(initial=0)), ends

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed 32-bit integers, encoding only the cache misses."""
        packed = list(map(self.remembered.get, pieces))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), PIECES_PER_CALL):
            indices = cache_misses[batch_start : batch_start + PIECES_PER_CALL]
            uncached = [pieces[idx] for idx in indices]
            (encoding,) = self.tokenizer.encode_batch_fast(
                [list(map(bytes.decode, uncached))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.uint32)
            ends = np.searchsorted(
                np.cumsum(self.token_bytes[ids]),
                np.cumsum(list(map(len, uncached))),
                side="right",
            )
            data = ids.tobytes()
            ends = (ends * ids.itemsize).tolist()
            has_capacity = len(self.remembered) < MAX_CACHED_PIECES
            for idx, piece, start, end in zip(indices, uncached, [0, *ends], ends):
                packed[idx] = data[start:end]
                if has_capacity and len(piece) <= MAX_CACHED_PIECE_BYTES:
                    self.remembered[piece] = packed[idx]
        return packed


def _supports_pretokenization(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and set(token["content"].encode()).isdisjoint(GAPS + MARKS)
            and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", ())
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into pieces, and return them with the cumulative piece count at the end of each text."""
    _, offsets, buffer = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    candidates = np.flatnonzero(_build_byte_mask(GAPS + MARKS)[data[2:]]) + 2
    after_word = (data[candidates - 1] > SPACE_BYTE) & ~_build_byte_mask(
        UNICODE_SPACE_PREFIX_BYTES
    )[data[candidates - 2]]
    after_letter = _build_byte_mask(ascii_letters.encode())[data[candidates - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        after_letter | after_word & _build_byte_mask(GAPS)[data[candidates]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), buffer]
    )
    return pieces, np.searchsorted(boundaries, offsets[1:])


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
