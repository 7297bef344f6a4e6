"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

Lines are compared by the Jaccard similarity of their character shingles. Candidates come from LSH banding of
one-permutation MinHash signatures (Li, Owen and Zhang, 2012) and are verified on their full shingle sets.
Union-find then groups the matches into connected components, and the first line of each component is kept.

Small counts in the inner loops use doubles, which represent them exactly and avoid costly integer overflow checks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.llm.documents import (
    DOCUMENT_KEYS,
    join_findings,
    select_keyed_documents,
    let,
)
from lotline.llm.linking import link_buckets, find_shared_buckets
from lotline.llm.storage import read_table, store, materialize_bucketed
from lotline.operators.joins import join_lookup
from lotline.session import tune_for_high_cardinality, disable_parquet_dictionary

# Shingles are sliced from UTF-16, whose fixed-width code units allow random access.
_CODE_UNIT_BYTES = 2
# A line counts as short if it has at most this many bytes per signature bin.
_SHORT_BYTES_PER_BIN = 2
# A line that fills less than this fraction of the bins has too few distinct shingles for a sketch.
_FILL_RATIO = 0.625
# Number of bits that a sketch keeps from each MinHash value.
_SKETCH_BITS = 4
_PARITY_WORDS = 32
# The signature aggregation has several groups per line, so each task gets only part of a shuffle partition.
_TASKS_PER_PARTITION = 2


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for finding near-duplicate lines.

    Lines of similarity ``s`` become candidates with a probability of about ``1 - (1 - s ** rows) ** bands``: by
    default 99.98% at 0.8, regardless of length. A line shorter than a shingle is treated as a single shingle.
    Characters above U+FFFF count as two.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    rows: int = 4

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return ``node``, ``buckets`` (one per band) and a ``sketch`` (a few bits per bin) for distinct lines.

        The buckets and sketch use all of a line's shingles and depend only on the shingle set. The same holds for
        ``repetitive_above``, which is about twice the cardinality of that set.
        """
        with tune_for_high_cardinality(lines.sparkSession):
            return materialize_bucketed(
                self._sign(self._hashes(lines)), "node", _TASKS_PER_PARTITION
            )

    def comparable(self, lines: DataFrame) -> DataFrame:
        """Replace the ``text`` of each repetitive line with its distinct ``shingles``, which are cheaper to compare."""
        is_repetitive = self._last_start(
            _encode_utf16(col("text"))
        ) > _CODE_UNIT_BYTES * col("repetitive_above")
        updates = {
            "shingles": when(
                is_repetitive, array_distinct(self._shingles_of(col("text")))
            ),
            "text": when(~is_repetitive, col("text")),
        }
        return lines.withColumns(updates).drop("repetitive_above")

    def verify_pairs(self, pairs: DataFrame) -> DataFrame:
        shingle_sets = struct(
            self._shingles().alias("shingles"),
            self._shingles("other_").alias("other_shingles"),
        )
        pairs = pairs.filter(self._plausible()).select(
            "node", "other", inline(array(shingle_sets))
        )
        union_size = size(array_union("shingles", "other_shingles"))
        return pairs.withColumn("either", _evaluate_once(union_size)).filter(
            self._alike()
        )

    def verify_tiles(self, tiles: DataFrame, lines: DataFrame) -> DataFrame:
        """Verify each pair only in its first shared bucket, and only if it passes the parity prefilter.

        Each differing parity bit implies a shingle that only one of the lines has. This cheaply prunes the many pairs
        in a near-duplicate cluster that fall just below the threshold.
        """
        lines = store(lines.join(tiles.select("node").distinct(), "node"))
        with tune_for_high_cardinality(lines.sparkSession):
            lines = store(lines.join(self._parities(lines), "node"))
        # Parities are never null. Marking them non-nullable avoids null checks on every pair.
        lines = lines.withColumns(
            {f"parity{n}": coalesce(f"parity{n}", lit(0)) for n in range(_PARITY_WORDS)}
        )
        tiles = join_lookup(tiles, lines, "node", "inner")
        build_rows = tiles.filter("NOT is_probe").toDF(
            *(f"other_{name}" for name in tiles.columns)
        )
        hamming_distance = sum(
            expr(f"double(bit_count(parity{n} ^ other_parity{n}))")
            for n in range(_PARITY_WORDS)
        )
        max_distance = ceil(
            expr("double(size) + other_size")
            * ((1 - self.threshold) / (1 + self.threshold))
        )
        # The lambda makes Spark compile the condition in small pieces. As one piece it is too large for the JVM's JIT.
        common_buckets = F.filter(
            "buckets", lambda bucket, band: bucket == col("other_buckets")[band]
        )
        is_tile_pair = (col("tile") == col("other_tile")) & (
            col("side") > col("other_side")
        )
        is_candidate = (
            is_tile_pair
            & (hamming_distance <= max_distance)
            & (col("bucket") == get(common_buckets, 0))
        )
        pairs = (
            tiles.filter("is_probe")
            .join(build_rows, is_candidate)
            .withColumnRenamed("other_node", "other")
        )
        return self.verify_pairs(pairs)

    def _parities(self, lines: DataFrame) -> DataFrame:
        """Return each line's shingle set ``size`` and one parity bit per hash class, set if its count is odd."""
        lines = lines.select("node", "text", "shingles").repartition("node").distinct()
        hashes = lines.select(
            "node", explode(array(self._shingles())).alias("shingles")
        )
        hashes = hashes.select(
            "node", explode(array_distinct("shingles")).alias("hash")
        )
        word_index = pmod(shiftright("hash", 6), lit(_PARITY_WORDS)).alias("word")
        bits = expr("bit_xor(shiftleft(1L, int(hash & 63)))")
        parity_words = hashes.groupBy("node", word_index).agg(
            bits.alias("bits"), count("*").alias("n")
        )
        parities = (
            expr(f"bit_or(IF(word = {n}, bits, 0)) AS parity{n}")
            for n in range(_PARITY_WORDS)
        )
        return parity_words.groupBy("node").agg(F.sum("n").alias("size"), *parities)

    @property
    def _sections(self) -> int:
        return (self.bands + 1) // 2

    @property
    def _bins(self) -> int:
        return 2 * self.rows * self._sections

    @property
    def _rank_bits(self) -> int:
        return 64 - max((2 * self.rows - 1).bit_length(), 2)

    def _sign(self, hashes: DataFrame) -> DataFrame:
        """Aggregate shingle ``hashes`` into one MinHash signature per line.

        Each hash belongs to one section, which holds the bins of two bands, so it is aggregated into only those bins.
        Its top bits select its bin. XORing them with a bin's index sorts that bin first, so the minimum is the bin's
        lowest hash or, if it is empty, that of the nearest non-empty bin. An empty section has null buckets.

        The more distinct hashes a line has, the lower its minima fall in their bins, giving a cardinality estimate.
        """
        num_bins = 2 * self.rows
        sections = range(self._sections)
        rank_bits = self._rank_bits
        minima = [
            F.min(col("hash").bitwiseXOR(shiftleft(lit(n).cast("long"), rank_bits)))
            for n in range(num_bins)
        ]
        bits = [
            shiftleft(min_hash.bitwiseAND(2**_SKETCH_BITS - 1), _SKETCH_BITS * n)
            for n, min_hash in enumerate(minima)
        ]
        section = floor(
            col("hash").bitwiseAND(0xFFFF) * (self._sections / 2**16)
        ).alias("section")
        section_stats = hashes.groupBy("node", section).agg(
            xxhash64(*minima[::2]).alias("even"),
            xxhash64(*minima[1::2]).alias("odd"),
            reduce(lambda acc, x: acc.bitwiseOR(x), bits).alias("bits"),
            sum(
                (min_hash < 2**rank_bits - 2**63).cast("double") for min_hash in minima
            ).alias("filled"),
            sum(
                greatest(1 - (min_hash + 2.0**63) / 2.0**rank_bits, lit(0.0))
                for min_hash in minima
            ).alias("reach"),
        )

        def pivot_by_section(*names: str) -> list[Column]:
            return [
                F.max(when(col("section") == n, col(name)))
                for n in sections
                for name in names
            ]

        sketch = array(
            *(
                coalesce(section_bits, lit(0))
                for section_bits in pivot_by_section("bits")
            )
        )
        return section_stats.groupBy("node").agg(
            array(*pivot_by_section("even", "odd")[: self.bands]).alias("buckets"),
            when(F.sum("filled") >= _FILL_RATIO * self._bins, sketch).alias("sketch"),
            floor(
                try_divide(lit(2 * self._bins**2), self._bins - F.sum("reach"))
            ).alias("repetitive_above"),
        )

    def _hashes(self, lines: DataFrame) -> DataFrame:
        """Explode each line into one row per shingle, with the shingle's ``hash``."""
        lines = lines.select(
            "node", _evaluate_once(_encode_utf16(col("text"))).alias("units")
        )
        shingles = lines.select("*", explode(self._starts(col("units"))).alias("start"))
        return shingles.select(
            "node", self._hash_at(col("units"), col("start")).alias("hash")
        )

    def _plausible(self) -> Column:
        """Check that the sketches' Hamming distance is at most four standard deviations above the mean at threshold.

        Sketches of short or repetitive lines are unreliable because their bins duplicate each other, so these lines
        always go on to verification.
        """
        num_bins = self._bins
        jaccard_distance = 1 - self.threshold
        mean = num_bins * jaccard_distance * _SKETCH_BITS / 2
        variance = mean * (1 + self.threshold * _SKETCH_BITS) / 2
        diff_bits = (
            col("sketch")[n].bitwiseXOR(col("other_sketch")[n])
            for n in range(self._sections)
        )
        is_short = (
            greatest(octet_length("text"), octet_length("other_text"))
            <= _SHORT_BYTES_PER_BIN * num_bins
        )
        return is_short | (
            zeroifnull(sum(map(bit_count, diff_bits))) <= mean + 4 * variance**0.5
        )

    def _alike(self) -> Column:
        """Check the Jaccard threshold, computing the intersection only if an upper bound on its size passes."""
        union_size = col("either")
        max_intersection = size("shingles") + size("other_shingles") - union_size
        intersection_size = size(array_intersect("shingles", "other_shingles"))
        return (max_intersection / union_size >= self.threshold) & (
            intersection_size / union_size >= self.threshold
        )

    def _shingles(self, prefix: str = "") -> Column:
        return coalesce(f"{prefix}shingles", self._shingles_of(col(f"{prefix}text")))

    def _shingles_of(self, text: Column) -> Column:
        def hash_shingles(code_units: Column) -> Column:
            return transform(
                self._starts(code_units), lambda start: self._hash_at(code_units, start)
            )

        return let(_encode_utf16(text), hash_shingles)

    def _starts(self, code_units: Column) -> Column:
        return sequence(lit(1), self._last_start(code_units), lit(_CODE_UNIT_BYTES))

    def _last_start(self, code_units: Column) -> Column:
        return greatest(
            length(code_units) - _CODE_UNIT_BYTES * self.shingle_chars + 1, lit(1)
        )

    def _hash_at(self, code_units: Column, start: Column) -> Column:
        return xxhash64(
            substring(code_units, start, _CODE_UNIT_BYTES * self.shingle_chars)
        )


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Deduplicate similar lines, keeping the one with the lowest ``doc_id`` and line number in each component.

    Lines are split on LF. Lines and shingles are identified by 64-bit hashes. Every row of ``docs`` is returned, with
    its remaining lines in ``text`` and the number of removed lines in ``count_column``, which overwrites any existing
    column of that name.

    Blank lines are always kept, so null and empty texts are unchanged. Rows with a null ID are excluded from matching
    and pass through unchanged. Rows with the same ID and text count once and get the same result. There is no limit
    on line length.
    """
    occurrences = _lines(docs)
    lines = occurrences.groupBy("node").agg(
        F.min("text").alias("text"), count("*").alias("copies")
    )
    with disable_parquet_dictionary(docs.sparkSession):
        lines = materialize_bucketed(lines, "node", _TASKS_PER_PARTITION)
        signatures = similarity.signatures(lines)
        members = find_shared_buckets(
            signatures.select("node", explode("buckets").alias("bucket")), lines
        )
        candidates = store(
            similarity.comparable(_get_candidate_lines(lines, signatures, members))
        )
        forest = link_buckets(
            members, candidates, similarity.verify_pairs, similarity.verify_tiles
        )
        duplicates_by_doc = _find_duplicate_locations(
            occurrences, _get_component_roots(lines, forest)
        ).groupBy(*DOCUMENT_KEYS)
        return _remove_lines(
            docs,
            duplicates_by_doc.agg(collect_set("line_no").alias("line_nos")),
            count_column,
        )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document after corpus-wide removal of near-duplicate lines."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark neither recomputes it at each use nor evaluates it earlier."""
    return explode(array(value))


def _encode_utf16(text: Column) -> Column:
    return encode(text, "UTF-16BE")


def _lines(docs: DataFrame) -> DataFrame:
    lines = select_keyed_documents(docs).select(
        *DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    is_non_blank = (col("text") >= "!") | col("text").rlike(r"\S")
    return lines.filter(is_non_blank).withColumn("node", xxhash64("text"))


def _line_location() -> Column:
    return struct(*DOCUMENT_KEYS, "line_no")


def _get_candidate_lines(
    lines: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the signature and ``text`` of each line that shares a bucket with another line."""
    candidates = signatures.join(
        members.select("node").distinct().hint("shuffle_hash"), "node"
    )
    return lines.select("node", "text").join(candidates.hint("shuffle_hash"), "node")


def _get_component_roots(lines: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` that has exact or near duplicates."""
    linked = forest.union(forest.select(col("root").alias("node"), "root").distinct())
    duplicated = lines.join(linked.hint("shuffle_hash"), "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    return duplicated.select("node", coalesce("root", "node").alias("root"))


def _find_duplicate_locations(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the location of every line occurrence except the first in each component."""
    locations = store(
        join_lookup(occurrences, roots.hint("shuffle_hash"), "node", "inner").drop(
            "node", "text"
        )
    )
    first_locations = locations.groupBy("root").agg(
        F.min(_line_location()).alias("kept")
    )
    return join_lookup(locations, first_locations.hint("shuffle_hash"), "root").filter(
        _line_location() != col("kept")
    )


def _remove_lines(
    docs: DataFrame, lines_to_remove: DataFrame, count_column: str
) -> DataFrame:
    docs, finding_column = join_findings(docs, store(lines_to_remove))
    line_nos = col(finding_column)["line_nos"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = let(split("text", "\n"), join_remaining_lines)
    updates = {
        "text": when(line_nos.isNull(), col("text")).otherwise(deduplicated_text),
        count_column: coalesce(array_size(line_nos), lit(0)),
    }
    return docs.withColumns(updates).drop(finding_column)
