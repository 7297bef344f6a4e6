"""Remove long repeated byte strings from a corpus, using the suffix arrays of many small collections.

Column-wise suffix array construction takes one pass per byte of the longest string, and the passes cannot be
distributed, so documents are first split into short overlapping segments. Every window (a substring of the minimum
length) has an anchor, or minimizer: its fixed-size substring with the lowest hash. Adjacent windows with the same
anchor form a segment. Equal windows have equal anchors, so once segments are partitioned by anchor, each task can
index its partition independently without missing a repeat.

Two steps keep the indexes small: segments are deduplicated to their first occurrence, and segments with a unique
anchor are skipped because they cannot match another. Skewed anchors (those with too many distinct segments) are
handled by re-splitting their segments with longer anchors, up to the window length.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotline.llm.arrays import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    rebatch_by_size,
    expand_ranges,
    mark_run_starts,
    rebatch_by_group,
)
from lotline.llm.collection_bwt import build_suffix_index
from lotline.llm.documents import (
    DOCUMENT_KEYS,
    join_findings,
    select_keyed_documents,
    let,
    unique_column_name,
)
from lotline.llm.storage import file_system, read_table, store
from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_lookup
from lotline.session import make_scratch_folder, get_shuffle_partitions

MIN_REPEAT_BYTES = 100
# An anchor with more distinct segments than this is treated as skewed, and its segments are re-split.
MAX_SEGMENTS_PER_ANCHOR = 1000
_SEGMENTS_PER_COLLECTION = 15_000
_FRAGMENT_BYTES = 1 << 15
# A fragment is a byte range of a document: the whole text in the first pass, then a segment being re-split.
_FRAGMENT_KEYS = (*DOCUMENT_KEYS, "start")
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``end`` for spans of previously seen windows. Spans may overlap."""
    data = col("text").cast("binary").alias("data")
    fragments = select_keyed_documents(docs).select(
        *DOCUMENT_KEYS, lit(0).alias("start"), data
    )
    spans = []
    for anchor_bytes in sorted({-(-min_bytes // 3), -(-min_bytes * 4 // 5), min_bytes}):
        positions = store(
            _find_shared_anchor_positions(fragments, min_bytes, anchor_bytes)
        )
        segments = store(_deduplicate_segments(fragments, positions, anchor_bytes))
        start = col("start") + col("offset")
        occurrences = positions.select(*_FRAGMENT_KEYS, inline("places"))
        occurrences = occurrences.select(
            *DOCUMENT_KEYS, start.alias("start"), (start + col("length")).alias("end")
        )
        spans.append(occurrences.join(segments, list(_FRAGMENT_KEYS), "left_anti"))

        anchors = store(segments.groupBy("anchor").count().filter("count > 1"))
        is_skewed = (col("count") > max_segments) & (anchor_bytes < min_bytes)
        candidates = join_lookup(
            segments, anchors.filter(~is_skewed), "anchor", "inner"
        )
        spans.append(
            store(_find_repeats_in_segments(candidates, min_bytes, anchor_bytes))
        )
        if anchors.filter(is_skewed).isEmpty():
            break
        fragments = store(
            join_lookup(segments, anchors.filter(is_skewed), "anchor", "inner").select(
                *_FRAGMENT_KEYS, "data"
            )
        )
    return union_by_name(spans)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a lower ``doc_id``, or a lower offset in the same document. Substrings are matched against the
    original input, may overlap, and never cross documents. Returns ``docs`` with ``kept`` (the remaining bytes,
    which may end mid-character), ``n_bytes``, ``n_removed`` and ``n_spans`` (the number of maximal removed spans).
    Existing columns with those names are overwritten; all others pass through.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their full text. Rows
    with the same id and text count once and get the same result. Texts may be of any length.
    """
    spans = find_repeated_spans(docs, min_bytes, max_segments).groupBy(*DOCUMENT_KEYS)
    docs, findings_col = join_findings(
        docs,
        store(
            spans.agg(_merge_spans(sort_array(collect_list(struct("start", "end")))))
        ),
    )
    data = coalesce(col("text"), lit("")).cast("binary")
    merged_spans = col(findings_col)["runs"]

    def remove_spans(data: Column) -> Column:
        starts = array_prepend(merged_spans["ends"], 0)
        ends = array_append(merged_spans["starts"], length(data))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    remaining_col = unique_column_name(docs, "remaining")
    docs = docs.withColumn(
        remaining_col,
        when(merged_spans.isNull(), data).otherwise(let(data, remove_spans)),
    )
    output_columns = {
        "kept": col(remaining_col),
        "n_bytes": length(data).cast("long"),
        "n_removed": (length(data) - length(remaining_col)).cast("long"),
        "n_spans": coalesce(array_size(merged_spans["starts"]), lit(0)).cast("long"),
    }
    return docs.withColumns(output_columns).drop(findings_col, remaining_col)


def documents_without_repeated_substrings(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Remove repeats of at least 100 bytes and return each document's removal counts and remaining-bytes SHA-256."""
    cleaned = remove_repeated_substrings(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into ``starts`` and ``ends`` arrays. Spans must be sorted and not nested."""

    def find_boundaries(spans: Column) -> Column:
        opening = F.filter(
            spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
        )
        closing = F.filter(
            spans,
            lambda span, i: (i == size(spans) - 1)
            | (span["end"] < spans[i + 1]["start"]),
        )
        return struct(opening["start"].alias("starts"), closing["end"].alias("ends"))

    return let(spans, find_boundaries).alias("runs")


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to ``width`` by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window start, anchor position and anchor hash wherever the anchor position changes.

    Hash ties resolve to the leftmost position. The data is processed in chunks that fit in the CPU cache.
    """
    position_mask = np.uint64((1 << (_FRAGMENT_BYTES + window_bytes).bit_length()) - 1)
    chunk_changes = []
    for chunk_start in range(0, len(data) - window_bytes + 1, _FRAGMENT_BYTES):
        hashes = data[
            chunk_start : chunk_start + _FRAGMENT_BYTES + window_bytes - 1
        ].astype(np.uint64)
        for level, step in enumerate(_doubling_steps(anchor_bytes)):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 3**level, 2**64))
                + hashes[step:]
            )
        minimizers = hashes * np.uint64(_HASH_MULTIPLIER) & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = np.flatnonzero(mark_run_starts(minimizers))
        positions = (minimizers[starts] & position_mask).astype(np.int64)
        chunk_changes.append(
            [
                chunk_start + starts,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            ]
        )
    changes = np.concatenate(chunk_changes, axis=1)
    return changes[:, mark_run_starts(changes[1])]


def _split_segments(
    fragments: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split fragments into segments so that each window belongs to exactly one.

    Returns the fragment keys, ``offset``, ``length``, ``anchor`` and ``lead`` (the anchor's offset in the segment).
    """
    data, offsets = flatten_bytes(fragments["data"])
    changes, anchor_positions, anchor_hashes = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )
    # Also split at each fragment's start, and at the first window that extends past its end.
    split_points = np.sort(
        np.concatenate([changes, offsets[:-1], offsets[1:] - window_bytes + 1])
    )
    starts = split_points[:-1]
    ends = split_points[1:] + window_bytes - 1
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (ends - starts >= window_bytes) & (ends <= offsets[row_idx + 1])
    row_idx, starts, ends = row_idx[is_valid], starts[is_valid], ends[is_valid]
    change_idx = np.searchsorted(changes, starts, "right") - 1
    segments = {
        "anchor": anchor_hashes[change_idx],
        "lead": (anchor_positions[change_idx] - starts).astype(np.int32),
        "offset": (starts - offsets[row_idx]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(
        {key: fragments[key].take(row_idx) for key in _FRAGMENT_KEYS} | segments
    )


def _find_shared_anchor_positions(
    fragments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """For each fragment, return the positions (``places``) of segments whose anchor occurs more than once.

    The text is segmented twice, once to count and once to filter. This costs no more than materializing all segments.
    """

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_segments(batch, window_bytes, anchor_bytes)
            for batch in rebatch_by_size(batches, "data")
        )

    schema = "doc_id long, text_hash int, start int, anchor long, lead int, offset int, length int"
    positions = fragments.filter(length("data") >= window_bytes).mapInArrow(
        segment_partition, schema
    )
    shared_anchors = store(
        positions.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    by_fragment = join_lookup(
        positions, shared_anchors.hint("shuffle_hash"), "anchor", "inner"
    ).groupBy(*_FRAGMENT_KEYS)
    return by_fragment.agg(
        collect_set(struct("offset", "length", "lead")).alias("places")
    )


def _deduplicate_segments(
    fragments: DataFrame, positions: DataFrame, anchor_bytes: int
) -> DataFrame:
    """Return the first occurrence of each distinct segment as a fragment, with its ``anchor`` and ``data``."""

    def extract_segment(data: Column, position: Column) -> Column:
        segment_data = substring(data, position["offset"] + 1, position["length"])
        return struct(
            position["lead"].alias("lead"),
            position["offset"].alias("offset"),
            segment_data.alias("data"),
        )

    segment_array = let(
        col("data"),
        lambda data: transform(
            "places", lambda position: extract_segment(data, position)
        ),
    )
    segments = fragments.join(
        positions.hint("shuffle_hash"), list(_FRAGMENT_KEYS)
    ).select(*_FRAGMENT_KEYS, inline(segment_array))
    first_occurrence = F.min(
        struct(*DOCUMENT_KEYS, (col("start") + col("offset")).alias("start"))
    )
    anchor = xxhash64(substring("data", col("lead") + 1, anchor_bytes)).alias("anchor")
    deduplicated = segments.groupBy(F.hash("data"), "data", "lead").agg(
        first_occurrence.alias("first")
    )
    return deduplicated.select(anchor, "first.*", "lead", "data")


def _find_repeats_in_segments(
    segments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the spans of repeated windows, excluding first occurrences.

    Segments are indexed in collections that never split an anchor group.
    """
    spark = segments.sparkSession
    scratch_folder = make_scratch_folder(spark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(scratch_folder)
        for collection in rebatch_by_group(batches, "anchor", _SEGMENTS_PER_COLLECTION):
            # Sort in corpus order so that the lowest start among equal windows is the first occurrence.
            collection = _trim_segments(collection, window_bytes, anchor_bytes).sort_by(
                [(key, "ascending") for key in _FRAGMENT_KEYS]
            )
            data, offsets = flatten_bytes(collection["data"])
            _, lcp, starts = build_suffix_index(
                data, offsets, window_bytes, fs, f"{root}/{uuid.uuid4().hex}"
            )
            is_group_start = lcp < window_bytes
            first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
            repeat_starts = np.sort(
                starts[starts != first_starts[np.cumsum(is_group_start) - 1]]
            ).astype(np.int64)
            yield _windows_to_spans(
                collection,
                lengths_to_offsets(np.diff(offsets) + 1),
                repeat_starts,
                window_bytes,
            )

    partitioned = segments.repartition(
        get_shuffle_partitions(spark), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, "doc_id long, text_hash int, start int, end int"
    )


def _trim_segments(
    segments: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Trim segments before indexing, which is quadratic in segment length.

    If extending the anchor in one direction gives a substring unique to its segment, no repeated window can extend
    further in that direction.
    """
    data, offsets = flatten_bytes(segments["data"])
    starts, ends, anchor_starts = (
        offsets[:-1],
        offsets[1:],
        offsets[:-1] + segments["lead"].to_numpy(),
    )

    def is_unique(substring_starts: np.ndarray, width: int) -> np.ndarray:
        mask = (substring_starts >= starts) & (substring_starts + width <= ends)
        substrings = split_bytes(
            data[substring_starts[mask, None] + np.arange(width)].ravel(),
            width * np.arange(mask.sum() + 1),
        )
        codes = substrings.dictionary_encode().indices.to_numpy()
        mask[mask] = np.bincount(codes)[codes] == 1
        return mask

    for margin in (
        (window_bytes - anchor_bytes) * quarter // 4 for quarter in (1, 2, 3)
    ):
        starts = np.where(
            is_unique(anchor_starts - margin, anchor_bytes + margin),
            anchor_starts - margin,
            starts,
        )
        ends = np.where(
            is_unique(anchor_starts, anchor_bytes + margin),
            anchor_starts + anchor_bytes + margin,
            ends,
        )
    start = segments["start"].to_numpy() + starts - offsets[:-1]
    trimmed = {
        "start": start,
        "data": split_bytes(
            data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ),
    }
    return pa.record_batch(
        {key: segments[key] for key in DOCUMENT_KEYS} | trimmed
    ).filter(ends - starts >= window_bytes)


def _windows_to_spans(
    collection: pa.RecordBatch,
    offsets: np.ndarray,
    window_starts: np.ndarray,
    window_bytes: int,
) -> pa.RecordBatch:
    """Convert sorted window starts within a collection to document-relative spans."""
    run_starts = np.flatnonzero(
        mark_run_starts(window_starts - np.arange(len(window_starts)))
    )
    segment_idx = np.searchsorted(offsets, window_starts[run_starts], "right") - 1
    start = (
        collection["start"].to_numpy()[segment_idx]
        + window_starts[run_starts]
        - offsets[segment_idx]
    )
    end = start + np.diff(run_starts, append=len(window_starts)) + window_bytes - 1
    spans = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    return pa.record_batch(
        {key: collection[key].take(segment_idx) for key in DOCUMENT_KEYS} | spans
    )
