"""Load a SentencePiece model file as a table of lattice edges.

In a unigram model, an edge's score is its piece's log probability. A BPE model has merge ranks instead, which
additive edge scores cannot reproduce. However, whether a piece forms depends only on the last token of the text
before its right half: that token must end with the left half, and must not have consumed it in an earlier merge.
Numbering the pieces depth first, with each piece a child of its right half, puts those tokens in one contiguous
interval. A BPE edge is therefore admissible if the best path up to its right half ends in that interval, and the
longest admissible edge is the correct one.
"""

from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from lotline.llm.arrays import split_bytes, flatten_bytes, lengths_to_offsets

# SentencePiece's whitespace marker. Words and pieces are stored with plain spaces here.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0

EDGE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "number": pa.int32(),
        "right_half": pa.int32(),
        "after_from": pa.int32(),
        "after_to": pa.int32(),
    }
)


class PieceModel:
    """A unigram or BPE model without user-defined or unused pieces."""

    def __init__(self, path: str):
        self.serialized = Path(path).read_bytes()
        model = model_format.ModelProto.FromString(self.serialized)
        piece_type = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        has_unsupported_pieces = any(
            piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for piece in model.pieces
        )
        if (
            has_unsupported_pieces
            or trainer.treat_whitespace_as_suffix
            or trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model.")
        self.adds_space = normalizer.add_dummy_prefix
        self.rewrites_text = (
            bool(normalizer.precompiled_charsmap) or normalizer.remove_extra_whitespaces
        )
        self.byte_ids = [
            i for i, piece in enumerate(model.pieces) if piece.type == piece_type.BYTE
        ]
        self.unknown_id = next(
            i
            for i, piece in enumerate(model.pieces)
            if piece.type == piece_type.UNKNOWN
        )

        vocab = {
            p.piece.replace(SPACE_MARKER, " "): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_type.NORMAL
        }
        scores = {piece: model.pieces[i].score for piece, i in vocab.items()}
        self.is_bpe = is_bpe = trainer.model_type == trainer.BPE
        edges = (
            _build_merge_edges(scores)
            if is_bpe
            else [{"piece": piece, "score": scores[piece]} for piece in vocab]
        )
        self.edges = pa.Table.from_pylist(
            [edge | {"id": vocab.get(edge["piece"])} for edge in edges], EDGE_SCHEMA
        )
        self.unknown_score = 0.0 if is_bpe else min(scores.values()) - _UNKNOWN_PENALTY

        surfaces = {i: piece.encode() for piece, i in vocab.items()} | {
            self.unknown_id: trainer.unk_surface.encode()
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        # All out-of-range ids map to an extra, empty entry at the end.
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces) + 1)],
            pa.large_binary(),
        )

        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
            self.joinable[pair] = True

        normalizer.precompiled_charsmap = b""
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        self.without_normalizer = model.SerializeToString()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the words and each text's offset into them.

        Splits fall between characters whose adjoining byte pair occurs in no piece, so no token spans two words.
        """
        data, text_offsets = flatten_bytes(self._normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:], mode="clip"
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return split_bytes(data, word_offsets).view(pa.large_string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def encode_runs(self, words: pa.Array) -> pa.Array:
        """Use the SentencePiece library to encode words that are too long for a lattice."""
        encoded = []
        if len(words):
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.without_normalizer
            )
            encoded = processor.encode(words.to_pylist(), num_threads=1)
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        data, offsets = flatten_bytes(
            self.surfaces.take(np.minimum(ids, len(self.surfaces) - 1))
        )
        texts = split_bytes(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self.adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(token_ids.is_valid(), texts, None)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.rewrites_text:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.serialized
            )
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        has_marker = pc.any(pc.match_substring_regex(texts, SPACE_MARKER)).as_py()
        return pc.replace_substring(texts, SPACE_MARKER, " ") if has_marker else texts


class _Merge(NamedTuple):
    """A piece's last merge, and the highest rank among all merges that lead to it."""

    left: str
    right: str
    rank: float
    ready: float


def _find_last_merge(piece: str, scores: dict[str, float]) -> _Merge | None:
    """Run BPE on a piece's own text and return the last merge, or None if no merge can ever produce the piece."""
    parts, merge = list(piece), None
    while len(parts) > 1:
        rank, i = min(
            (-scores.get(left + right, -inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == inf:
            return None
        merge = _Merge(
            parts[i], parts[i + 1], rank, max(rank, merge.ready if merge else -inf)
        )
        parts[i : i + 2] = [merge.left + merge.right]
    return merge


def _build_merge_edges(scores: dict[str, float]) -> list[dict]:
    merges = {
        piece: merge for piece in scores if (merge := _find_last_merge(piece, scores))
    }
    ready_rank = defaultdict(
        lambda: -inf, {piece: merge.ready for piece, merge in merges.items()}
    )
    # A half is consumed at the merge's rank, or once the other half has formed if later. The leftmost merge wins ties.
    children = defaultdict(list)
    for piece, (left, right, rank, _) in merges.items():
        children[right].append(
            (
                (
                    max(rank, ready_rank[left])
                    if ready_rank[left] > ready_rank[right]
                    else rank
                ),
                piece,
            )
        )

    preorder, subtree_end = {}, {}

    def visit(piece: str) -> None:
        preorder[piece] = len(preorder)
        children[piece].sort(reverse=True)
        for _, child in children[piece]:
            visit(child)
        subtree_end[piece] = len(preorder) - 1

    characters = sorted({character for piece in scores for character in piece})
    for character in characters:
        visit(character)

    edges = [
        {"piece": character, "score": 0.0, "number": preorder[character]}
        for character in characters
    ]
    for piece, (left, right, rank, _) in merges.items():
        effective_rank = (
            max(rank, ready_rank[right])
            if ready_rank[right] >= ready_rank[left]
            else rank
        )
        num_later_merges = bisect_left(
            children[left], -effective_rank, key=lambda child: -child[0]
        )
        interval_end = (
            subtree_end[children[left][num_later_merges - 1][1]]
            if num_later_merges
            else preorder[left]
        )
        interval = {
            "right_half": len(right),
            "after_from": preorder[left],
            "after_to": interval_end,
        }
        edges.append(
            {"piece": piece, "score": 0.0, "number": preorder[piece], **interval}
        )
    return edges
