"""NumPy views of Arrow batches, for work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in portions of about this size, which bounds a task's temporary arrays.
PORTION_BYTES = 1 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets between them. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries between consecutive ``offsets`` of ``data``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the number of each element's list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Marks the first row of every run of rows with equal keys."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def iter_chunk_slices(texts: pa.Array, size: int = PORTION_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of ``size`` bytes and one more text at most."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(mark_run_starts(starts // size)).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in portions, by the size of ``column``."""
    for batch in batches:
        for portion in iter_chunk_slices(batch[column], size):
            yield batch[portion]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` into batches of about ``rows`` rows or more that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group and sum(map(len, held)) + last_group >= rows:
            yield pa.concat_batches([*held, batch[:last_group]])
            held, batch = [], batch[last_group:]
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one. The constants are those of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
