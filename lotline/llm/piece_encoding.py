"""SentencePiece encoding through a relational lattice, and decoding as a column expression.

Each distinct word of the corpus is encoded once: its substrings are joined to the piece table, and a Viterbi
pass over the matching edges selects the path. Documents are then assembled from their words' token ids. The most
frequent words are looked up in a table loaded by every task, and the rest are resolved with a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    broadcast,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    rebatch_by_size,
    iter_chunk_slices,
)
from lotline.llm.documents import let, unique_column_name, sanitize_text
from lotline.llm.piece_model import PieceModel
from lotline.llm.storage import (
    SharedTable,
    read_table,
    broadcast_model,
    store,
    resolve_tokenizer_path,
)
from lotline.operators.joins import join_lookup

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_BROADCAST_WORDS = 1 << 19
# A word's edges are collected into one row. Words over this limit are encoded in their document's task instead.
MAX_LATTICE_BYTES = 256
# A task sorts the edges of about this many words in memory.
_WORDS_PER_TASK = 10_000
_CHUNK_BYTES = 2 << 20
# Sentinel for an out-of-vocabulary character. Larger than any real token id.
_MISSING_ID = (1 << 23) - 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def explode_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Explode ``words`` to one row per ``edge``: each substring matching a piece, and each unknown character."""
    max_piece_length = pc.max(pc.utf8_length(model.edges["piece"])).as_py()
    ends = words.select(
        "*", explode(sequence(lit(1), char_length("word"))).alias("end")
    )
    starts = sequence(greatest(col("end") - max_piece_length, lit(0)), col("end") - 1)
    spans = ends.select("*", explode(starts).alias("start"))
    substrings = spans.withColumn(
        "piece", substring("word", col("start") + 1, col("end") - col("start"))
    )
    joined = substrings.join(
        broadcast(words.sparkSession.createDataFrame(model.edges)), "piece", "left"
    )
    edges = joined.filter("score IS NOT NULL OR end = start + 1")
    return edges.select(*words.columns, _edge_struct(model).alias("edge"))


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add each word's token ``ids``. Rows must be unique by ``word``.

    Shuffling and sorting the words up front avoids doing so for the edges, which are about 30 times as numerous.
    """
    words = words.repartition(
        1 + words.count() // _WORDS_PER_TASK, "word"
    ).sortWithinPartitions(*words.columns)
    lattices = explode_lattice_edges(words, model).groupBy(*words.columns)
    best_steps = (_viterbi_by_merges if model.is_bpe else _viterbi_by_scores)(
        sort_array(collect_list("edge"))
    )
    return lattices.agg(
        let(best_steps, lambda steps: _backtrack(steps, model)).alias("ids")
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add the ``token_ids`` of each ``text`` to ``docs``, matching the SentencePiece library's output.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` flags whether they reproduce the text.

    Null text yields null and empty text an empty array. Invalid UTF-8 is replaced with U+FFFD. Document ids may be
    null or duplicated, and texts may be any length. Other columns pass through unless an output column replaces them.
    """
    added_columns = {"token_ids": "array<int>"} | (
        {"round_trip": "boolean"} if verify else {}
    )
    spark, docs = docs.sparkSession, docs.drop(*added_columns)
    model_broadcast = broadcast_model(spark, model)
    lexicon = store(encode_words(store(_count_words(docs, model_broadcast)), model))
    frequent_words = _select_frequent_words(lexicon, max_broadcast_words)
    rare_col = unique_column_name(docs, "rare")
    rare_words = store(
        _lookup_rare_word_ids(docs, lexicon, model_broadcast, frequent_words)
    ).select(struct("*").alias(rare_col))
    join_keys = {
        unique_column_name(docs, name): key for name, key in _document_keys().items()
    }
    compressed = docs.withColumns(
        join_keys | {"text": arrow_udf(_compress, "binary")(make_valid_utf8("text"))}
    )
    join_condition = [
        col(key_col) == col(rare_col)[name]
        for key_col, name in zip(join_keys, _document_keys(), strict=True)
    ]
    joined = compressed.join(
        rare_words.hint("shuffle_hash"), join_condition, "left"
    ).withColumn(rare_col, col(rare_col)["ids"])
    text_index = docs.columns.index("text")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _FrequentWordLookup(frequent_words)
        chunks = rebatch_by_size(batches, "text", _CHUNK_BYTES // 3)
        decompressed = (
            chunk.set_column(text_index, "text", _decompress(chunk["text"]))
            for chunk in chunks
        )
        for batch in rebatch_by_size(decompressed, "text", _CHUNK_BYTES):
            ids = _assemble_token_ids(
                batch["text"], batch[rare_col].flatten(), model_broadcast.value, lookup
            )
            batch = batch.drop_columns(rare_col).append_column("token_ids", ids)
            if verify:
                matches_text = pc.equal(
                    model_broadcast.value.decode(ids),
                    batch["text"].cast(pa.large_binary()),
                )
                batch = batch.append_column("round_trip", matches_text.fill_null(True))
            yield batch

    output_schema = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in added_columns.items()}
    ).schema
    return joined.drop(*join_keys).mapInArrow(encode_batches, output_schema)


def decode(spark: SparkSession, token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, skipping control, null and out-of-range ids. A null array yields null.

    This inverts ``encode`` except for the model's normalization. Like SentencePiece, it treats U+2581 as a space.
    """
    model_broadcast = broadcast_model(spark, model)

    @arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(ids).cast(pa.binary())

    return make_valid_utf8(to_bytes(token_ids).cast("string"))


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    model = PieceModel(model_path or resolve_tokenizer_path(DEFAULT_MODEL))
    encoded = encode(docs.select("doc_id", "text"), model, verify=True)
    return encoded.select(
        "doc_id", "token_ids", array_size("token_ids").alias("n_tokens"), "round_trip"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids, with a round-trip check."""
    return encode_and_verify(read_table(spark, folder, "documents"))


def _edge_struct(model: PieceModel) -> Column:
    """Build an edge that sorts by end, longest first. ``step`` packs the piece's number, id and start into a long."""

    def to_high_bits(value: Column) -> Column:
        return shiftleft(value.cast("long"), 32)

    step = (
        to_high_bits(coalesce("number", lit(-1)))
        + coalesce("id", lit(_MISSING_ID)) * 256
        + col("start")
    )
    if not model.is_bpe:
        score = coalesce("score", lit(model.unknown_score))
        return struct("end", "start", score.alias("score"), step.alias("step"))
    # A single character may follow any token, so its seam points to position 0, where the check always passes.
    return struct(
        "end",
        "start",
        zeroifnull(col("end") - col("right_half")).alias("seam"),
        to_high_bits(zeroifnull("after_from")).alias("lowest"),
        to_high_bits(zeroifnull("after_to") + 1).alias("beyond"),
        step.alias("step"),
    )


def _viterbi_by_scores(edges: Column) -> Column:
    """Return the last step of the highest-scoring path for each prefix of a word."""

    def relax(best: Column, edge: Column) -> Column:
        end = edge["end"]
        score = best[edge["start"]]["score"] + edge["score"]
        extended = concat(
            F.slice(best, 1, end),
            array(struct(score.alias("score"), edge["step"].alias("step"))),
        )
        return when(
            (F.size(best) == end) | (score > best[end]["score"]), extended
        ).otherwise(best)

    return aggregate(
        edges, expr("array(named_struct('score', 0D, 'step', 0L))"), relax
    )["step"]


def _viterbi_by_merges(edges: Column) -> Column:
    """Return the last step of the unique path of admissible transitions for each prefix of a word."""

    def relax(best: Column, edge: Column) -> Column:
        prev_step = best[edge["seam"]]
        is_admissible = (
            (F.size(best) == edge["end"])
            & (prev_step >= edge["lowest"])
            & (prev_step < edge["beyond"])
        )
        return when(is_admissible, concat(best, array(edge["step"]))).otherwise(best)

    return aggregate(edges, expr("array(0L)"), relax)


def _backtrack(steps: Column, model: PieceModel) -> Column:
    def follow_backpointer(path: Column, _: Column) -> Column:
        step = steps[path["end"]]
        token_id = shiftright(step, 8).bitwiseAND(_MISSING_ID).cast("int")
        start = step.bitwiseAND(255).cast("int")
        fallback_ids = _unknown_character_ids(substring("word", path["end"], 1), model)
        ids = concat(
            when(token_id == _MISSING_ID, fallback_ids).otherwise(array(token_id)),
            path["ids"],
        )
        return when(
            path["end"] > 0, struct(start.alias("end"), ids.alias("ids"))
        ).otherwise(path)

    initial_path = struct(
        (F.size(steps) - 1).alias("end"), array().cast("array<int>").alias("ids")
    )
    return aggregate(steps, initial_path, follow_backpointer)["ids"]


def _unknown_character_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_ids = expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: byte_ids[conv(hex_byte, 16, 10).cast("int")]
    )


def _document_keys() -> dict[str, Column]:
    """Return a document's join keys. The text determines its words; the id is only a salt for duplicate texts."""
    return {"text_hash": xxhash64("text"), "spread": F.hash("doc_id")}


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= MAX_LATTICE_BYTES


def _count_words(docs: DataFrame, model: Broadcast) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            chunk_counts = [
                model.value.split(texts[chunk])[0].value_counts()
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            counts = pa.Table.from_struct_array(
                pa.chunked_array(chunk_counts)
            ).group_by("values", use_threads=False)
            counts = counts.aggregate([("counts", "sum")])
            counts = pa.table(
                {
                    "word": counts["values"].cast(pa.string()),
                    "count": counts["counts_sum"],
                }
            )
            yield from counts.filter(_fits_lattice(counts["word"])).to_batches()

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(hash_strings(words).view(np.int64))


def _select_frequent_words(lexicon: DataFrame, max_words: int) -> SharedTable:
    """Select at most ``max_words`` of the most frequent words, cutting off at one of 256 log-frequency buckets."""
    bucket = floor(4 * log2("count"))
    total = 0
    cutoff = -1
    for bucket_id, size in sorted(
        lexicon.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total := total + size) > max_words:
            cutoff = bucket_id
            break
    words = lexicon.filter(bucket > cutoff).select(
        arrow_udf(_hash_words, "long")("word").alias("hash"), "word", "ids"
    )
    return SharedTable(words.repartition(1).sortWithinPartitions("hash"))


class _FrequentWordLookup:
    """Task-local lookup over the table returned by ``_select_frequent_words``."""

    def __init__(self, table: SharedTable):
        hashes, self.words, self.ids = (
            column.combine_chunks() for column in table.load().columns
        )
        self.hashes = hashes.to_numpy()

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's index into the matched token id lists (-1 if not frequent), along with those lists."""
        encoded = words.dictionary_encode()
        rows = np.searchsorted(self.hashes, _hash_words(encoded.dictionary).to_numpy())
        rows = pa.array(rows, mask=rows == len(self.hashes))
        is_frequent = np.array(
            pc.equal(self.words.take(rows), encoded.dictionary).fill_null(False)
        )
        indices = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        return indices[encoded.indices.to_numpy()], self.ids.take(
            rows.filter(is_frequent)
        )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd. They dominate the shuffle, and end up a third smaller than with Spark's default codec."""
    compress = zstandard.ZstdCompressor(1).compress
    return pa.array(
        [text and compress(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _decompress(texts: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [text and decompress(text) for text in texts.to_pylist()], pa.binary()
    ).view(pa.string())


def _lookup_rare_word_ids(
    docs: DataFrame, lexicon: DataFrame, model: Broadcast, frequent_words: SharedTable
) -> DataFrame:
    """Return the token ``ids`` of each document's rare words, ordered by position."""
    join_keys = _document_keys()

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _FrequentWordLookup(frequent_words)
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            words, offsets = model.value.split(batch["text"])
            rare_indices = np.flatnonzero(
                (lookup.find(words)[0] < 0) & _fits_lattice(words)
            )
            doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            word_columns = {
                "position": rare_indices - offsets[doc_indices],
                "word": words.take(rare_indices).cast(pa.string()),
            }
            yield pa.record_batch(
                {key: batch[key].take(doc_indices) for key in batch.schema.names[:-1]}
                | word_columns
            )

    texts = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        sanitize_text().alias("text"),
    )
    rare_words = texts.mapInArrow(
        find_rare_words, "text_hash long, spread int, position long, word string"
    )
    encoded = join_lookup(rare_words, lexicon.select("word", "ids"), "word", "inner")
    sorted_words = sort_array(collect_set(struct("position", "ids")))
    return encoded.groupBy(*join_keys).agg(sorted_words["ids"].alias("ids"))


def _assemble_token_ids(
    texts: pa.Array, rare_ids: pa.Array, model: PieceModel, lookup: _FrequentWordLookup
) -> pa.Array:
    words, word_offsets = model.split(texts.fill_null(""))
    (indices, frequent_ids), fits_lattice = lookup.find(words), _fits_lattice(words)
    rare_indices = np.flatnonzero((indices < 0) & fits_lattice)
    oversized_indices = np.flatnonzero(~fits_lattice)
    indices[np.concatenate([rare_indices, oversized_indices])] = len(
        frequent_ids
    ) + np.arange(len(rare_indices) + len(oversized_indices))
    sources = [frequent_ids, rare_ids, model.encode_runs(words.take(oversized_indices))]
    encoded = pa.concat_arrays(
        [source.cast(_TOKEN_IDS_TYPE) for source in sources]
    ).take(indices)
    ids = encoded.flatten().to_numpy()
    doc_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[word_offsets]
    if not model.byte_ids:
        ids, doc_offsets = _merge_unknowns(ids, doc_offsets, model.unknown_id)
    return pa.ListArray.from_arrays(
        doc_offsets.astype(np.int32), ids, mask=texts.is_null()
    )


def _merge_unknowns(
    ids: np.ndarray, doc_offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids in a document into one token, for models without byte fallback."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[doc_offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[doc_offsets]
