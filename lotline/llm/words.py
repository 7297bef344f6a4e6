"""Tokenize batches of texts, using dictionary encoding so that each distinct word is processed only once."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotline.llm.arrays import (
    split_bytes,
    flatten_bytes,
    hash_strings,
    lengths_to_offsets,
    mix64,
)

WHITESPACE = string.whitespace
WHITESPACE_AND_PUNCTUATION = string.whitespace + string.punctuation


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Split texts into non-empty words on the given ASCII ``separators``."""
    data, text_offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(_build_word_byte_mask(separators)), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(raw_bytes.translate(None, separators.encode()), np.uint8)
    encoded = split_bytes(
        word_bytes, lengths_to_offsets(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_string())
    return TokenizedTexts(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation. The vocabulary may contain duplicates."""
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, tokenized as in ``split_normalized_words``, and each text's word offset.

    No dictionary is needed: a word of up to 16 bytes is read as two 64-bit integers, its prefix and its suffix.
    """
    data, text_offsets = flatten_bytes(
        pc.utf8_lower(pc.utf8_replace_slice(texts, 0, 0, " "))
    )
    raw_bytes = data.tobytes() + b" " * 8
    in_word = np.frombuffer(
        raw_bytes.translate(_build_word_byte_mask(WHITESPACE_AND_PUNCTUATION)), bool
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", raw_bytes, strides=1)
    prefixes = uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = mix64(prefixes) + lengths.astype(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] + uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxhash.xxh3_64_intdigest(raw_bytes[start:end]) for start, end in spans),
        np.uint64,
    )
    return hashes, np.searchsorted(starts, text_offsets)


def _build_word_byte_mask(separators: str) -> bytes:
    return bytes(chr(byte) not in separators for byte in range(256))
