"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing datasets"
(2012). Each pass, from the last column to the first, inserts one more suffix of every string. The partial result
is stored in a file, which each pass reads once sequentially while writing the next. The same scan computes the
insert positions of the next column's suffixes.

Each file entry represents one suffix. Its low byte is the symbol preceding the suffix, and the remaining bits are
the length of its longest common prefix (LCP) with the previous suffix in sorted order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from lotline.llm.arrays import lengths_to_offsets, mark_run_starts

BLOCK_ENTRIES = 1 << 18
_SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixIndex(NamedTuple):
    """The BWT, LCP array and suffix array, with one entry per suffix in sorted order.

    ``symbol`` is the preceding symbol (0 for a whole string), ``common`` is the LCP length with the previous suffix,
    and ``start`` is the position in the collection, where each string is followed by one slot for its empty suffix.
    """

    symbol: np.ndarray
    common: np.ndarray
    start: np.ndarray


class _BwtUpdates(NamedTuple):
    """Rows of the next BWT, their LCP values, and the string whose suffix is inserted (-1 for an LCP-only update)."""

    row: np.ndarray
    common: np.ndarray
    string: np.ndarray


def build_suffix_index(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    filesystem: fs.FileSystem,
    path_prefix: str,
    block_entries: int = BLOCK_ENTRIES,
) -> SuffixIndex:
    """Build a suffix index of the strings in ``data`` delimited by ``offsets``, capping LCP values at ``max_lcp``.

    Temporary file paths start with ``path_prefix``, and each file is deleted once it has been read.
    """
    lengths = np.diff(offsets)
    dtype = np.min_scalar_type(max_lcp << 8)
    counts = np.zeros(len(_SYMBOLS), np.int64)
    pending = []
    blocks = iter([np.empty(0, dtype)])
    for column in range(lengths.max(initial=0), -1, -1):
        # A string's empty suffix is inserted first, after the empty suffixes of the strings already started.
        starting = np.flatnonzero(lengths == column)
        num_started = np.count_nonzero(lengths > column)
        pending.append(
            _BwtUpdates(
                num_started + np.arange(len(starting)),
                np.zeros_like(starting),
                starting,
            )
        )
        updates = _sort_updates_by_row(pending)
        symbols = np.zeros(len(lengths), np.uint8)
        if column:
            active = lengths >= column
            symbols[active] = data[offsets[:-1][active] + column - 1]
            counts += np.bincount(symbols[active], minlength=len(_SYMBOLS))
        lf_mapping = _LFMapping(
            np.count_nonzero(lengths >= column - 1) + lengths_to_offsets(counts)[:-1],
            max_lcp,
        )
        pending = []
        with filesystem.open_output_stream(f"{path_prefix}-{column}") as sink:
            for block, new_rows, new_strings in _apply_updates(
                blocks, updates, symbols
            ):
                sink.write(block)
                pending.append(lf_mapping.changes(block, new_rows, new_strings))
        blocks = _read_blocks_and_delete(
            filesystem, f"{path_prefix}-{column}", dtype, block_entries
        )
    entries = np.concatenate([np.empty(0, dtype), *blocks])
    is_whole_string = updates.string >= 0
    bwt = entries.astype(np.uint8)
    return SuffixIndex(
        bwt,
        entries >> 8,
        _starts(
            bwt, offsets, updates.string[is_whole_string], updates.row[is_whole_string]
        ),
    )


def _sort_updates_by_row(pending: list[_BwtUpdates]) -> _BwtUpdates:
    updates = _BwtUpdates(*map(np.concatenate, zip(*pending)))
    order = np.argsort(updates.row, kind="stable")
    return _BwtUpdates(*(values[order] for values in updates))


def _read_blocks_and_delete(
    filesystem: fs.FileSystem, path: str, dtype: np.dtype, block_entries: int
) -> Iterator[np.ndarray]:
    with filesystem.open_input_stream(path) as source:
        while block := source.read(block_entries * dtype.itemsize):
            yield np.frombuffer(block, dtype)
    filesystem.delete_file(path)


def _apply_updates(
    blocks: Iterator[np.ndarray], updates: _BwtUpdates, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge ``updates`` into ``blocks``, yielding each new block with its inserted rows and their string ids."""
    new_rows = updates.row[updates.string >= 0]
    new_strings = updates.string[updates.string >= 0]
    old_rows_before = new_rows - np.arange(len(new_rows))
    num_read = 0
    num_inserted = 0
    for old_block in blocks:
        block_start = num_read + num_inserted
        num_read = num_read + len(old_block)
        insert_slice = slice(
            num_inserted,
            num_inserted := np.searchsorted(old_rows_before, num_read, "right"),
        )
        rows = new_rows[insert_slice] - block_start
        string_ids = new_strings[insert_slice]
        is_old = np.ones(len(old_block) + len(rows), bool)
        is_old[rows] = False
        block = np.empty(len(is_old), old_block.dtype)
        block[is_old], block[rows] = old_block, symbols[string_ids]
        update_slice = slice(
            *np.searchsorted(updates.row, [block_start, block_start + len(block)])
        )
        positions = updates.row[update_slice] - block_start
        block[positions] = updates.common[update_slice] << 8 | block[positions] & 0xFF
        yield block, rows, string_ids


class _LFMapping:
    """Streaming LF mapping for one pass: maps each row to the row of its suffix extended left by one symbol.

    Suffixes extended by the same symbol keep their relative order. The LCP of two adjacent ones is one plus the
    minimum LCP between their original rows. It changes only at an inserted suffix and at the one after it.
    """

    def __init__(self, bucket_starts: np.ndarray, max_lcp: int):
        self.next_row, self.depth = bucket_starts, max_lcp
        # Minimum LCP since each symbol's last occurrence, or -1 before its first.
        self.least = np.full(len(_SYMBOLS), -1)

    def changes(
        self, block: np.ndarray, new_rows: np.ndarray, new_strings: np.ndarray
    ) -> _BwtUpdates:
        symbols, size = block.astype(np.uint8), len(block)
        lcp = np.full(size + 2, self.depth, np.min_scalar_type(self.depth))
        lcp[:size] = block >> 8
        sorted_rows = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=sorted_rows), size
        )
        present_symbols = np.flatnonzero(bucket_offsets[1:] > bucket_offsets[:-1])

        new_ranks = _compute_ranks(
            new_rows, symbols[new_rows], sorted_rows, bucket_offsets
        )
        ranks = np.sort(
            np.concatenate(
                [
                    new_ranks,
                    np.minimum(new_ranks + 1, size - 1),
                    bucket_offsets[present_symbols],
                ]
            )
        )
        ranks = ranks[mark_run_starts(ranks)]
        rows = sorted_rows[ranks]
        string_ids = np.full(len(ranks), -1)
        string_ids[np.searchsorted(ranks, new_ranks)] = new_strings
        row_symbols = symbols[rows]
        bucket_ranks = ranks - bucket_offsets[row_symbols]
        min_lcp = _range_minima(
            lcp, np.where(bucket_ranks, sorted_rows[ranks - 1] + 1, 0), rows + 1
        )
        min_lcp = np.where(
            bucket_ranks, min_lcp, np.minimum(min_lcp, self.least[row_symbols])
        )
        updates = _BwtUpdates(
            self.next_row[row_symbols] + bucket_ranks,
            np.minimum(min_lcp + 1, self.depth),
            string_ids,
        )

        self.next_row, self.least = self.next_row + np.diff(bucket_offsets), np.minimum(
            self.least, lcp.min()
        )
        last_rows = sorted_rows[bucket_offsets[present_symbols + 1] - 1]
        self.least[present_symbols] = _range_minima(
            lcp, last_rows + 1, np.full_like(last_rows, size + 1)
        )
        return updates


def _compute_ranks(
    rows: np.ndarray,
    symbols: np.ndarray,
    sorted_rows: np.ndarray,
    bucket_offsets: np.ndarray,
) -> np.ndarray:
    """Return the ranks of a small set of ``rows``, given their ``symbols``, among all rows sorted by symbol."""
    ranks = np.empty_like(rows)
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols)
    offsets = lengths_to_offsets(counts).tolist()
    bucket_offsets = bucket_offsets.tolist()
    for symbol in np.flatnonzero(counts).tolist():
        indices = order[offsets[symbol] : offsets[symbol + 1]]
        ranks[indices] = (
            sorted_rows[
                bucket_offsets[symbol] : bucket_offsets[symbol + 1]
            ].searchsorted(rows[indices])
            + bucket_offsets[symbol]
        )
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ascending ranges are reversed so that NumPy skips the gaps between them."""
    return np.minimum.reduceat(values, np.column_stack([starts, stops])[::-1].ravel())[
        ::2
    ][::-1]


def _starts(
    bwt: np.ndarray, offsets: np.ndarray, string_ids: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Recover the suffix array by following the inverse LF mapping from the rows of the whole strings."""
    has_symbol = np.ones(len(bwt), bool)
    has_symbol[rows] = False
    inverse_lf = np.flatnonzero(has_symbol)[np.argsort(bwt[has_symbol], kind="stable")]
    suffix_array = np.empty(len(bwt), np.min_scalar_type(len(bwt)))
    positions = offsets[string_ids] + string_ids
    while len(rows):
        suffix_array[rows], has_next = positions, rows >= len(string_ids)
        rows = inverse_lf[rows[has_next] - len(string_ids)]
        positions = positions[has_next] + 1
    return suffix_array
