"""Normalize leetspeak, inserted separators and repeated letters by noisy-channel decoding.

Each character of a suspicious word is a lattice position. It can be kept, replaced by a letter it resembles, or
deleted. Viterbi decoding selects the path with the lowest total cost: the channel cost of the obfuscation plus the
cost of the restored text under a character 4-gram model of the corpus. Costs are negative natural log probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    rebatch_by_size,
    iter_chunk_slices,
    expand_ranges,
    mark_run_starts,
)
from lotline.llm.documents import sanitize_text

# Characters mapped to the letters they can replace: leetspeak, a masked vowel, and Cyrillic homoglyphs.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "*": "aeiou",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs of a homoglyph, a separator, a doubled letter and a longer repetition.
_LOOK_ALIKE = 3.0
_SPACER = 1.0
_DOUBLED = 7.0
_DRAWN_OUT = 1.0
# Costs of keeping a digit or symbol, a symbol such as $ before a letter, and a space between spaced-out letters.
_LITERAL_SIGN = 2.3
_ODD_SIGN = 6.0
_WORD_GAP = 7.0

# Language model alphabet: a word boundary, a to z, any digit and any non-ASCII character.
_BOUNDARY = 0
_DIGIT = 27
_FOREIGN = 28
_SYMBOLS = 29
_NGRAM_ORDER = 4
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_EMPTY_SYMBOL = -1
# Longer runs without a space are split into chunks of this size, which are decoded in parallel.
_MAX_LATTICE_BYTES = 256


def _build_symbol_table() -> np.ndarray:
    symbols = np.full(256, _FOREIGN, np.uint8)
    symbols[:128] = _BOUNDARY
    symbols[list(string.digits.encode())] = _DIGIT
    symbols[list(string.ascii_letters.encode())] = np.tile(np.arange(1, 27), 2)
    return symbols


def _regex_char_class(characters) -> str:
    return "[" + "".join(rf"\x{{{ord(character):x}}}" for character in characters) + "]"


_SYMBOL_TABLE = _build_symbol_table()
_SIGN = _regex_char_class(HOMOGLYPHS)
_GAP = _regex_char_class(SEPARATORS)
_OBFUSCATION_PATTERN = "|".join(
    [
        f"[a-z]{_GAP}*{_SIGN}",
        f"{_SIGN}{_GAP}*[a-z]",
        f"[a-z]{_GAP}+[a-z]",
        *(2 * c for c in string.ascii_lowercase),
    ]
)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model.

    Indexed as ``costs[state * _SYMBOLS + symbol]``, where a state is the last three symbols of the current word.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "CharacterModel":
        """Count the 4-grams of all texts and smooth them by Witten-Bell interpolation."""
        partial_counts_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
            _count_ngrams, "gram long, count long"
        )
        totals = (
            partial_counts_df.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((_SYMBOLS,) * _NGRAM_ORDER)
        counts.flat[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
            lower_order_probs = probs
            num_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probs = (ngram_counts + num_types * lower_order_probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
            if order > 2:
                probs[:, _BOUNDARY] = lower_order_probs[_BOUNDARY]
        return cls(-np.log(probs).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, with A-Z lowercased. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
        boundaries = _find_lattice_boundaries(data, text_offsets)
        words = (
            split_bytes(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        is_suspicious = pc.match_substring_regex(words.dictionary, _OBFUSCATION_PATTERN)
        suspicious_words = words.dictionary.filter(is_suspicious)
        decoded_chunks = [
            self._decode(suspicious_words[chunk])
            for chunk in iter_chunk_slices(suspicious_words, 1 << 18)
        ]
        decoded = (
            pa.concat_arrays(decoded_chunks) if decoded_chunks else suspicious_words
        )
        data, offsets = flatten_bytes(
            pc.replace_with_mask(words.dictionary, is_suspicious, decoded).take(
                words.indices
            )
        )
        return split_bytes(
            data, offsets[np.searchsorted(boundaries, text_offsets)]
        ).view(pa.large_string())

    def _decode(self, words: pa.Array) -> pa.Array:
        """Decode each word. A newline terminates its lattice so that all paths end in the same state."""
        starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        observed = np.frombuffer(
            "\n".join([*words.to_pylist(), ""]).encode("utf-32-le"), np.int32
        )
        decoded = self._viterbi(*_build_lattice(observed), starts)
        text = decoded[decoded != _EMPTY_SYMBOL].tobytes().decode("utf-32-le")
        offsets = lengths_to_offsets(decoded != _EMPTY_SYMBOL)[starts].tolist()
        return pa.array(
            [text[start : stop - 1] for start, stop in zip(offsets, offsets[1:])],
            pa.large_string(),
        )

    def _viterbi(
        self, candidates: np.ndarray, channel_costs: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the best path's candidate at each position. Vectorized across words, one character per step."""
        word_idx = np.arange(len(starts) - 1)
        state = np.zeros_like(word_idx)
        cost = np.zeros(len(word_idx))
        lengths = np.diff(starts)
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[word_idx] > step)
            path_idx, candidate_idx = np.nonzero(
                np.isfinite(channel_costs[starts[word_idx[active]] + step])
            )
            parent = active[path_idx]
            word_idx = word_idx[parent]
            prev_state = state[parent]
            position = starts[word_idx] + step
            emitted = candidates[position, candidate_idx]
            symbol = _SYMBOL_TABLE.take(emitted, mode="clip")
            ngram = prev_state * _SYMBOLS + symbol
            is_epsilon = (emitted == _EMPTY_SYMBOL) | (ngram == _BOUNDARY)
            cost = (
                cost[parent]
                + channel_costs[position, candidate_idx]
                + np.where(is_epsilon, 0, self.costs[ngram])
            )
            state = np.where(
                is_epsilon, prev_state, ngram % _NUM_STATES * (symbol != _BOUNDARY)
            )
            order = np.lexsort((cost, word_idx * _NUM_STATES + state))
            best = order[mark_run_starts(word_idx[order], state[order])]
            word_idx = word_idx[best]
            state = state[best]
            cost = cost[best]
            backpointers.append(
                (
                    parent[best],
                    position[best],
                    emitted[best],
                    np.flatnonzero(lengths[word_idx] == step + 1),
                )
            )
        result = np.empty(starts[-1], np.int32)
        best_paths = np.empty(0, np.int64)
        for parent, position, emitted, finished in reversed(backpointers):
            best_paths = np.concatenate([best_paths, finished])
            result[position[best_paths]], best_paths = (
                emitted[best_paths],
                parent[best_paths],
            )
        return result


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    continuation_bytes = bytes(range(0x80, 0xC0))
    for batch in rebatch_by_size(batches, "text"):
        data, _ = flatten_bytes(
            pc.binary_join_element_wise(
                " " * (_NGRAM_ORDER - 1), batch["text"], " ", ""
            )
        )
        symbols = np.frombuffer(
            data.tobytes().translate(_SYMBOL_TABLE.tobytes(), continuation_bytes),
            np.uint8,
        )
        ngrams = symbols.astype(np.int32)
        for step in range(1, _NGRAM_ORDER):
            ngrams = ngrams[:-1] * _SYMBOLS + symbols[step:]
        counts += np.bincount(ngrams, minlength=len(counts))
    seen_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen_ngrams, "count": counts[seen_ngrams]})


def _find_lattice_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: after whitespace (except one space between isolated characters) and in overlong runs."""
    padded = np.pad(data, 2)
    spaces = np.flatnonzero(data <= ord(" "))
    has_isolated_neighbors = (
        _SYMBOL_TABLE[padded[spaces]] + _SYMBOL_TABLE[padded[spaces + 4]] == _BOUNDARY
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~(has_isolated_neighbors & (data[spaces] == ord(" ")))] + 1] = (
        True
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    overlong = np.flatnonzero(np.diff(boundaries) > _MAX_LATTICE_BYTES)
    num_splits = (
        boundaries[overlong + 1] - boundaries[overlong] - 1
    ) // _MAX_LATTICE_BYTES
    split_offsets = (
        np.repeat(boundaries[overlong], num_splits)
        + expand_ranges(np.ones_like(num_splits), num_splits) * _MAX_LATTICE_BYTES
    )
    while (is_continuation_byte := data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation_byte
    return np.insert(
        boundaries, np.searchsorted(boundaries, split_offsets), split_offsets
    )


def _build_lattice(observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates (keep, delete, substitute) and their costs, infinite where disallowed."""
    candidates = np.full(
        (len(observed), 2 + max(map(len, HOMOGLYPHS.values()))), _EMPTY_SYMBOL, np.int32
    )
    channel_costs = np.full(candidates.shape, np.inf, np.float32)
    candidates[:, 0] = observed
    is_non_final = np.roll(observed, -1) > ord(" ")
    is_letter = (observed >= ord("a")) & (observed <= ord("z"))
    channel_costs[:, 0] = np.where(
        is_non_final & (observed == ord(" ")), _WORD_GAP, _LITERAL_SIGN * ~is_letter
    )
    channel_costs[
        np.roll(is_letter, -1) & np.isin(observed, list(map(ord, "!$+|"))), 0
    ] = _ODD_SIGN
    is_repeat = ~mark_run_starts(observed) & (observed > ord(" "))
    is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    channel_costs[is_repeat & is_letter, 1] = np.where(
        is_elongated, _DRAWN_OUT, _DOUBLED
    )[is_repeat & is_letter]
    channel_costs[is_non_final & np.isin(observed, list(map(ord, SEPARATORS))), 1] = (
        _SPACER
    )
    for homoglyph, letters in HOMOGLYPHS.items():
        positions = np.flatnonzero(observed == ord(homoglyph))
        columns = slice(2, 2 + len(letters))
        candidates[positions, columns], channel_costs[positions, columns] = (
            list(map(ord, letters)),
            _LOOK_ALIKE,
        )
    return candidates, channel_costs
