"""Test encoding against the SentencePiece library. The edge-case texts are synthetic."""

import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import coalesce, lit
from sentencepiece import sentencepiece_model_pb2 as model_format

from lotline.llm.piece_encoding import DEFAULT_MODEL, decode, encode
from lotline.llm.piece_model import PieceModel
from lotline.llm.storage import store, resolve_tokenizer_path
from lotline.operators.frames import create_literal_df
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
)
from tests.support import sort_rows, collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    "Hello,  world!\n\tSecond line\r\n",
    "naïve Größe 日本語のテキスト 😀🦀 \0 \U0010ffff\U0010ffff",
    "<s> <0x41> <unk> </s>",
    "a" * 256 + "\n" + "a" * 257 + "\n" + "ab" * 5000,
    *(" " * n_spaces + "x" for n_spaces in range(40)),
    *(char * length for char in "-=*.a" for length in range(1, 40)),
]


@pytest.fixture(scope="module")
def path(tokenizers):
    return resolve_tokenizer_path(DEFAULT_MODEL, tokenizers)


def make_tokenizer_variant(path, output_dir, modify_model):
    """Write a copy of the tokenizer model with `modify_model` applied and return its path."""
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    modify_model(model)
    Path(output_dir, "altered.model").write_bytes(model.SerializeToString())
    return f"{output_dir}/altered.model"


def as_unigram_without_bytes(model):
    rng = random.Random(0)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = -rng.randrange(16, 256) / 16


@pytest.mark.parametrize("change", [None, as_unigram_without_bytes])
def test_token_ids_match_sentencepiece_for_broadcast_and_joined_words(
    spark, path, folder, change
):
    path = make_tokenizer_variant(path, folder, change) if change else path
    model = PieceModel(path)
    reference = sentencepiece.SentencePieceProcessor(path)
    rng = random.Random(1)
    pieces = model.edges["piece"].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 3000),
        *("".join(rng.choices(pieces, k=40)) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (2, "same id, other text"),
        (None, "no id"),
    ]

    result = store(
        encode(make_documents(spark, rows), model, verify=True, max_broadcast_words=100)
    )
    expected = [
        (doc_id, text, text if text is None else reference.encode(text))
        for doc_id, text in rows
    ]
    assert collect_sorted(result, "doc_id", "text", "token_ids") == sort_rows(expected)
    decoded = collect_sorted(
        result.filter("text <> ''").select(
            "token_ids", decode(spark, "token_ids", model)
        )
    )
    assert all(text == reference.decode(ids) for ids, text in decoded)
    assert change or collect_sorted(result.select("round_trip").distinct()) == [(True,)]
    assert_other_columns_untouched(result)


def test_round_trips_long_text_and_invalid_utf8(spark, path):
    docs = make_documents(
        spark,
        [
            (1, f"{random_text(0, 500)} " * 2000),
            (2, None),
            (3, "\N{LOWER ONE EIGHTH BLOCK}"),
        ],
    )
    docs = docs.withColumn("text", coalesce("text", lit(b"a\xffb").cast("string")))
    result = encode(docs, PieceModel(path), verify=True, max_broadcast_words=0)
    assert collect_sorted(result, "doc_id", "round_trip") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_decode_skips_control_and_invalid_token_ids(spark, path):
    ids = create_literal_df(
        spark, [([1, 264, None, -1, 99_999, 2],), ([],), (None,)], "ids array<int>"
    )
    assert collect_sorted(ids.select(decode(spark, "ids", PieceModel(path)))) == [
        (None,),
        ("",),
        ("a",),
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert encode(make_documents(spark, []), PieceModel(path)).collect() == []


def test_rejects_model_with_user_defined_pieces(path, folder):
    def add_symbol(model):
        model.pieces.add(piece="<mask>", type=model.SentencePiece.USER_DEFINED)

    with pytest.raises(ValueError, match="not a plain"):
        PieceModel(make_tokenizer_variant(path, folder, add_symbol))


def test_broadcast_size_does_not_grow_with_corpus_vocabulary(
    spark, path, broadcast_sizes
):
    model = PieceModel(path)
    reference = sentencepiece.SentencePieceProcessor(path)
    totals = []
    for text in (random_text(0, 5), random_text(0, 30_000)):
        broadcast_sizes.clear()
        assert encode(
            make_documents(spark, [(1, text)]), model
        ).first().token_ids == reference.encode(text)
        totals.append(sum(broadcast_sizes))
    assert totals[1] - totals[0] < 10_000
