"""An exact similarity join for edit distances of at most two, without comparing all pairs.

When a text is split into six segments, two edits affect at most two segments and leave the rest unchanged.
Each known text is therefore indexed under 15 signatures, one per pair of omitted segments. Each probe is
indexed under the signatures for every possible change in the lengths of those two segments.
Only texts that share a signature are compared.

Templated texts can produce skewed signatures. These are split recursively on the omitted segments, which
are a third as long, until the skew is resolved. No candidate is ever dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_lookup
from lotline.operators.sieve import split_by_bloom_filter
from lotline.session import materialize

MAX_EDITS = 2

_SEGMENTS = 6


def find_fuzzy_matches(
    probes: DataFrame, known: DataFrame, blocking_key: str, text: str, crowd: int = 256
) -> DataFrame:
    """Return distinct matching ``probe`` and ``known`` pairs per ``blocking_key``, with their ``edit_distance``.

    ``crowd`` is the skew threshold. A signature is split further when both sides share it and one has more than
    ``crowd`` texts, which bounds the comparisons at ``crowd`` times the number of signatures.
    """

    def tag_side(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(
            lit(is_probe).alias("is_probe"),
            col(blocking_key).alias("block"),
            col(text).alias("text"),
        )

    texts = union_by_name([tag_side(probes, True), tag_side(known, False)]).dropna()
    pending = texts.withColumns({"signature": xxhash64("block"), "rest": col("text")})
    unskewed_dfs = []
    while True:
        signatures = _filter_candidate_signatures(
            _generate_signatures(materialize(pending.distinct()))
        )
        skewed_signatures = materialize(_find_skewed_signatures(signatures, crowd))
        if skewed_signatures.isEmpty():
            break
        unskewed_dfs.append(
            join_lookup(signatures, skewed_signatures, "signature", "left_anti")
        )
        pending = join_lookup(signatures, skewed_signatures, "signature", "left_semi")
    return _compare_candidates(
        union_by_name([*unskewed_dfs, signatures])
    ).withColumnRenamed("block", blocking_key)


def _generate_signatures(texts: DataFrame) -> DataFrame:
    """Hash ``rest`` with each pair of segments omitted. For probes, also vary the omitted segments' lengths."""
    edit_budget = when(col("is_probe"), MAX_EDITS).otherwise(0)
    remaining_budget = edit_budget - F.abs("first_grown")
    variants = (
        texts.withColumn("first", explode(sequence(lit(0), lit(_SEGMENTS - 2))))
        .withColumn("second", explode(sequence(col("first") + 1, lit(_SEGMENTS - 1))))
        .withColumn("first_grown", explode(sequence(-edit_budget, edit_budget)))
        .withColumn(
            "second_grown", explode(sequence(-remaining_budget, remaining_budget))
        )
    )
    first = col("first")
    second = col("second")
    first_delta = col("first_grown")
    total_delta = first_delta + col("second_grown")
    length = F.length("rest") - total_delta

    def get_offset(segment: Column) -> Column:
        return floor(length * segment / _SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    first_start = get_offset(first)
    first_end = get_offset(first + 1) + first_delta
    second_start = get_offset(second) + first_delta
    second_end = get_offset(second + 1) + total_delta
    unchanged_parts = [
        slice_text(lit(0), first_start),
        slice_text(first_end, second_start),
        slice_text(second_end, F.length("rest")),
    ]
    return variants.filter(
        (length >= 0) & (first_start <= first_end) & (second_start <= second_end)
    ).select(
        "is_probe",
        "block",
        "text",
        xxhash64("signature", length, first, second, *unchanged_parts).alias(
            "signature"
        ),
        concat(
            slice_text(first_start, first_end), slice_text(second_start, second_end)
        ).alias("rest"),
    )


def _filter_candidate_signatures(signatures: DataFrame) -> DataFrame:
    """Prune signatures with Bloom filters before shuffling, since most occur on only one side and cannot match."""
    known = signatures.filter("NOT is_probe")
    probes = materialize(
        split_by_bloom_filter(
            signatures.filter("is_probe"), known, ["signature"]
        ).suspects
    )
    return union_by_name(
        [
            probes,
            materialize(split_by_bloom_filter(known, probes, ["signature"]).suspects),
        ]
    )


def _find_skewed_signatures(signatures: DataFrame, crowd: int) -> DataFrame:
    """Return shared signatures with more than ``crowd`` texts on either side.

    Known texts with at most two characters left in ``rest`` are not counted, as splitting cannot separate them.
    """
    is_probe = col("is_probe")
    counts = signatures.groupBy("signature").agg(
        count_if(is_probe).alias("probes"),
        count_if(~is_probe & (F.length("rest") > MAX_EDITS)).alias("known"),
    )
    return counts.filter(
        (greatest("probes", "known") > crowd) & (least("probes", "known") > 0)
    ).select("signature")


def _compare_candidates(signatures: DataFrame) -> DataFrame:
    probes = signatures.filter("is_probe").select(
        "signature", "block", col("text").alias("probe")
    )
    known = signatures.filter("NOT is_probe").select(
        "signature", "block", col("text").alias("known")
    )
    distance = levenshtein("probe", "known", MAX_EDITS).alias("edit_distance")
    pairs = probes.join(known, ["signature", "block"]).select(
        "block", "probe", "known", distance
    )
    return pairs.filter("edit_distance >= 0").distinct()
