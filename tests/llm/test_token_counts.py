import base64
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from lotline.llm import token_counts
from lotline.llm.token_counts import count_tokens, list_token_files, write_token_files
from lotline.operators.frames import create_literal_df
from tests.llm.support import make_documents, random_text, with_clashing_columns
from tests.support import sort_rows, collect_sorted

EOS_TOKEN_ID = 9


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), (">u4", 7), ("<u2", 10_000)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, monkeypatch, folder, token_type, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_SECTION", 5)
    files = {
        "random [1].bin": np.random.default_rng(0).integers(10, size=600).tolist(),
        "long.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, *[1] * 200, EOS_TOKEN_ID],
        "open.bin": [1, 2, 3],
        "empty.bin": [],
    }
    expected = []
    for name, tokens in files.items():
        Path(folder, name).write_bytes(np.array(tokens, token_type).tobytes() + b"\t")
        end_offsets = [
            offset for offset, token in enumerate(tokens) if token == EOS_TOKEN_ID
        ]
        end_offsets += [len(tokens)] * (tokens[-1:] not in ([], [EOS_TOKEN_ID]))
        for document_no, (prev_end, end) in enumerate(
            zip([-1, *end_offsets], end_offsets)
        ):
            expected.append(
                (name, document_no, prev_end + 1, end - prev_end - 1, end < len(tokens))
            )

    files_df = list_token_files(spark, folder)
    files_df = files_df.union(files_df).union(
        create_literal_df(
            spark, [(None, 4), ("nowhere", None)], "path string, length long"
        )
    )
    actual = collect_sorted(
        count_tokens(
            with_clashing_columns(files_df), EOS_TOKEN_ID, token_type, block_tokens
        )
    )
    assert [(Path(path).name, *rest) for path, *rest in actual] == sort_rows(expected)


def test_token_counts_of_written_documents_match_tiktoken(spark, tokenizers, folder):
    lines = Path(tokenizers, token_counts.DEFAULT_RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=token_counts.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|> größe 😀"),
        (4, random_text(0, 50_000)),
        (None, "twice"),
        (None, "twice"),
    ]
    written_docs = write_token_files(
        make_documents(spark, [*rows, (5, " " * 1_200_000)]), folder
    )
    counts = written_docs.join(
        count_tokens(list_token_files(spark, folder), block_tokens=50_000),
        ["path", "document_no"],
    )
    expected = [
        *((doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in rows),
        (5, 1_200_000),
    ]
    assert collect_sorted(counts, "doc_id", "n_tokens") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, tokenizers, folder):
    assert write_token_files(make_documents(spark, []), folder).collect() == []
    assert count_tokens(list_token_files(spark, folder)).collect() == []
