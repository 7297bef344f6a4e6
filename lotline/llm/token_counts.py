"""Count tokens per document in flat token files, which have no index and are delimited by an end-of-document id.

Files are split into blocks that tasks scan independently. A prefix scan over one summary row per block then gives
each block the number of documents that ended before it and the position of the last such end.
"""

import base64
import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from lotline.llm.arrays import rebatch_by_size
from lotline.llm.documents import sanitize_text
from lotline.llm.storage import (
    file_system,
    broadcast_model,
    store,
    resolve_tokenizer_path,
)
from lotline.session import make_folder, get_shuffle_partitions

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 50256
TOKEN_DTYPE = "<u2"
BLOCK_TOKENS = 1 << 22
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer's regex engine overflows its stack on a million spaces, so long runs are encoded in chunks.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{100000})")
_BLOCKS_PER_SECTION = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    ranks_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    token_dtype: str = TOKEN_DTYPE,
) -> DataFrame:
    """Write each text's byte-level BPE ids, followed by ``end_id``, to flat files (one per task).

    Returns a manifest of ``doc_id``, ``path`` and ``document_no`` (the document's index in that file). Files missing
    from the manifest are orphans from failed tasks. Every row is written, including duplicates, and null text is
    treated as empty.
    """
    spark, folder = docs.sparkSession, make_folder(docs.sparkSession, folder)
    lines = (
        Path(ranks_path or resolve_tokenizer_path(DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if (
        end_id in ranks.values()
        or max(end_id, *ranks.values()) > np.iinfo(token_dtype).max
    ):
        raise ValueError(
            "The end id must be no token's id, and all ids must fit the token type."
        )
    ranks_broadcast = broadcast_model(spark, ranks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks_broadcast.value,
            special_tokens={},
        )
        (fs, root), filename, docs_written = (
            file_system(folder),
            f"{uuid.uuid4().hex}.bin",
            0,
        )
        with fs.open_output_stream(f"{root}/_{filename}") as sink:
            for batch in rebatch_by_size(batches, "text"):
                tokens = []
                for text in batch["text"].to_pylist():
                    parts = (
                        _LONG_WHITESPACE_PATTERN.split(text)
                        if len(text) > 100_000
                        else [text]
                    )
                    tokens += [*map(encoding.encode_to_numpy, parts), [end_id]]
                sink.write(np.concatenate(tokens).astype(token_dtype).tobytes())
                locations = {
                    "path": [f"{folder}/{filename}"] * len(batch),
                    "document_no": docs_written + np.arange(len(batch)),
                }
                docs_written += len(batch)
                yield pa.record_batch({"doc_id": batch["doc_id"]} | locations)
        fs.move(f"{root}/_{filename}", f"{root}/{filename}")

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return store(
        texts.mapInArrow(write_partition, "doc_id long, path string, document_no long")
    )


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of the files in a folder or glob without reading their contents."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def count_tokens(
    files: DataFrame,
    end_id: int = END_OF_DOCUMENT,
    token_dtype: str = TOKEN_DTYPE,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: ``path``, ``document_no``, ``first_token``, ``n_tokens`` and ``is_closed``.

    ``files`` must have ``path`` and ``length``; other columns, rows with nulls and duplicate rows are ignored. Counts
    exclude the end id, so two consecutive end ids produce a document of 0 tokens. Tokens after a file's last end id
    form a document with ``is_closed`` false. Empty files have no documents, a document may span any number of
    blocks, and a truncated final token is not counted.
    """
    blocks = store(
        _find_document_ends(files, end_id, np.dtype(token_dtype), block_tokens)
    )
    blocks_with_offsets = blocks.filter("n_ends > 0").join(
        _prefix_scan(blocks), ["path", "block"]
    )
    ends = blocks_with_offsets.select("*", posexplode("ends").alias("place", "end"))
    first_token = coalesce(get("ends", col("place") - 1), "end_before") + 1
    return ends.select(
        "path",
        (col("documents_before") + col("place")).alias("document_no"),
        first_token.alias("first_token"),
        (col("end") - first_token).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("is_closed"),
    )


def _find_document_ends(
    files: DataFrame, end_id: int, token_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return each block's document ``ends`` as token offsets in its file, adding one at EOF if the file is unterminated."""
    file_sizes = (
        files.select(
            "path", expr(f"length div {token_dtype.itemsize}").alias("file_tokens")
        )
        .dropna()
        .distinct()
    )
    block_indices = sequence(lit(0), expr(f"(file_tokens - 1) div {block_tokens}"))
    blocks = file_sizes.filter("file_tokens > 0").withColumn(
        "block", explode(block_indices)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                (fs, path), block_start = (
                    file_system(block["path"]),
                    block["block"] * block_tokens,
                )
                n_bytes = (
                    min(block_tokens, block["file_tokens"] - block_start)
                    * token_dtype.itemsize
                )
                with fs.open_input_file(path) as source:
                    tokens = np.frombuffer(
                        source.read_at(n_bytes, block_start * token_dtype.itemsize),
                        token_dtype,
                    )
                ends = block_start + np.flatnonzero(tokens == end_id)
                if (
                    block_start + len(tokens) == block["file_tokens"]
                    and tokens[-1] != end_id
                ):
                    ends = np.append(ends, block["file_tokens"])
                yield batch[row_idx : row_idx + 1].append_column(
                    "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
                )

    partitioned = blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "block"
    )
    block_ends = partitioned.mapInArrow(
        scan_partition, "path string, file_tokens long, block long, ends array<long>"
    )
    return block_ends.withColumns(
        {"n_ends": size("ends"), "last_end": array_max("ends")}
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``documents_before`` and ``end_before`` (the previous end offset, or -1) within its file.

    The scan runs within sections of a file and across section totals, so no single task processes a whole large file.
    """
    blocks = blocks.select("path", "block", "n_ends", "last_end")
    blocks = blocks.withColumn("section", expr(f"block div {_BLOCKS_PER_SECTION}"))
    preceding_sections = (
        Window.partitionBy("path")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sections = blocks.groupBy("path", "section").agg(
        F.sum(F.sum("n_ends")).over(preceding_sections).alias("ends_above"),
        F.max(F.max("last_end")).over(preceding_sections).alias("last_above"),
    )
    preceding_blocks = (
        Window.partitionBy("path", "section")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.join(sections, ["path", "section"]).select(
        "path",
        "block",
        (
            zeroifnull("ends_above")
            + zeroifnull(F.sum("n_ends").over(preceding_blocks))
        ).alias("documents_before"),
        coalesce(F.max("last_end").over(preceding_blocks), "last_above", lit(-1)).alias(
            "end_before"
        ),
    )
