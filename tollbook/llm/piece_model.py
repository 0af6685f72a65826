"""Vectorized SentencePiece tokenization, using dynamic programming over a lattice of pieces.

A unigram model selects the highest-scoring path (Viterbi). A BPE model selects the unique path on
which all adjacent pieces are *compatible*, meaning that applying BPE to their concatenation yields
the same two pieces. That path is equivalent to applying BPE to the whole word.
"""

import math
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tollbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    expand_ranges,
    find_run_offsets,
    to_list_array,
)
from tollbook.llm.lattice import Edges, PieceMatcher
from tollbook.llm.texts import Texts, to_code_points

SPACE_MARK = "▁"

_NO_PIECE = -1
_MAX_CACHED_PAIRS = 500_000
_MIN_EDGES_TO_VECTORIZE = 64


class _BpeMergeChecker:
    """Checks whether adjacent BPE pieces are compatible and caches the results."""

    def __init__(self, vocab: dict[int, str], scores: np.ndarray):
        self._spellings, self._size = vocab, len(scores)
        self._scores = {
            piece_text: float(scores[piece_id])
            for piece_id, piece_text in vocab.items()
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._known: dict[int, bool] = {}

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return each merge's score with the piece's first and last symbols before that merge.

        The final entry is a sentinel with a score of -inf.
        """
        if piece_id not in self._histories:
            symbols = list(self._spellings[piece_id])
            history = []
            best_score = 0.0
            while best_score > -math.inf:
                pair_scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-math.inf)
                history.append((best_score, symbols[0], symbols[-1]))
                index = pair_scores.index(best_score) if pair_scores else 0
                symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
            self._histories[piece_id] = history
        return self._histories[piece_id]

    def _check(self, left_id: int, right_id: int) -> bool:
        if right_id not in self._spellings:
            return True
        if self._history(right_id)[-1][1] != self._spellings[right_id]:
            return False
        if left_id not in self._spellings:
            return True
        # Replay both pieces' merges, highest score first, checking for a merge across the boundary.
        left_history = self._history(left_id)
        right_history = self._history(right_id)
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i += left_score >= right_score
            j += left_score < right_score

    def can_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether two pieces are compatible.

        Any piece reachable through BPE merges may follow `_NO_PIECE`.
        """
        pair_key = left_id * self._size + right_id
        if pair_key not in self._known:
            if len(self._known) > _MAX_CACHED_PAIRS:
                self._known.clear()
            self._known[pair_key] = self._check(left_id, right_id)
        return self._known[pair_key]

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Apply `can_follow` to a batch of pairs, deduplicating first since few are distinct."""
        codes, pair_keys = pd.factorize(left_ids * self._size + right_ids)
        pair_ids = (side.tolist() for side in np.divmod(pair_keys, self._size))
        return np.fromiter(map(self.can_follow, *pair_ids), bool)[codes]


class _ViterbiState(NamedTuple):
    """Per-node state: a cut point flag (no edge spans it), best incoming edge and path score."""

    is_cut: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    total: np.ndarray


class PieceModel:
    """A BPE or unigram SentencePiece model.

    `vocab` maps the ids of normal pieces to their text, with `SPACE_MARK` replaced by a space.
    """

    def __init__(
        self,
        vocab: dict[int, str],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
        leading_space: bool,
    ):
        self._scores = scores
        self._byte_ids = byte_ids
        self._unknown = unknown_id
        self._leading_space = leading_space
        self._matcher = PieceMatcher(list(vocab.values()), list(vocab))
        self._merges = _BpeMergeChecker(vocab, scores) if is_bpe else None
        id_to_bytes = {
            piece_id: piece_text.encode() for piece_id, piece_text in vocab.items()
        }
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        id_to_bytes[unknown_id] = " ⁇ ".encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(scores))]
        )

    def words(self, texts: pa.Array) -> tuple[Texts, np.ndarray]:
        """Split texts into words before each run of spaces. No piece crosses these boundaries."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string())
        if self._leading_space:
            prefixed = pc.binary_join_element_wise(" ", normalized, "")
            normalized = pc.if_else(pc.equal(normalized, ""), normalized, prefixed)
        flat = Texts.of(normalized)
        is_space = flat.data == ord(" ")
        return flat.split(is_space & ~np.roll(is_space, 1))

    def _relax_together(self, edges: Edges, state: _ViterbiState) -> None:
        """Relax all edges into a set of nodes at once. No edge may start where another ends."""
        is_inner = ~state.is_cut[edges.starts]
        if self._merges:
            prev_pieces = np.where(is_inner, state.piece[edges.starts], _NO_PIECE)
            selected = self._merges.stay_apart(prev_pieces, edges.pieces)
        else:
            path_scores = (
                state.total[edges.starts] * is_inner + self._scores[edges.pieces]
            )
            order = np.lexsort((edges.starts, -path_scores, edges.ends))
            selected = order[find_run_offsets(edges.ends[order])[:-1]]
            state.total[edges.ends[selected]] = path_scores[selected]
        starts, ends, pieces = edges.select(selected)
        state.start[ends], state.piece[ends] = starts, pieces

    def _relax_singly(self, edges: Edges, state: _ViterbiState) -> None:
        """Relax edges sequentially in position order, when there are too few to vectorize."""
        is_cut, backpointers, best_pieces, best_scores = map(memoryview, state)
        for start, end, piece_id in zip(*map(memoryview, edges)):
            if self._merges:
                is_best = self._merges.can_follow(
                    _NO_PIECE if is_cut[start] else best_pieces[start], piece_id
                )
            else:
                score = (0 if is_cut[start] else best_scores[start]) + self._scores[
                    piece_id
                ]
                if is_best := best_pieces[end] == _NO_PIECE or (score, -start) > (
                    best_scores[end],
                    -backpointers[end],
                ):
                    best_scores[end] = score
            if is_best:
                backpointers[end], best_pieces[end] = start, piece_id

    def _path(self, edges: Edges, size: int) -> Edges:
        """Find the best path by relaxing edges in position order and backtracking.

        Segments between cut points are independent, so they are processed as one batch.
        """
        start_counts = np.bincount(edges.starts + 1, minlength=size + 1)
        is_cut = (
            np.cumsum(start_counts - np.bincount(edges.ends, minlength=size + 1)) == 0
        )
        cut_points = np.flatnonzero(is_cut)
        position = (
            edges.ends - cut_points[offsets_to_sequence_ids(cut_points)[edges.starts]]
        )
        order = np.argsort(
            position.astype(np.min_scalar_type(position.max())), kind="stable"
        )
        backpointers, best_pieces = np.full((2, size + 1), _NO_PIECE)
        state = _ViterbiState(is_cut, backpointers, best_pieces, np.zeros(size + 1))
        for start, end in pairwise(find_run_offsets(position[order])):
            if end - start < _MIN_EDGES_TO_VECTORIZE:
                self._relax_singly(edges.select(order[start:]), state)
                break
            self._relax_together(edges.select(order[start:end]), state)
        on_path, nodes = is_cut.copy(), cut_points[1:]
        while len(nodes):
            nodes = backpointers[nodes]
            nodes = nodes[~is_cut[nodes]]
            on_path[nodes] = True
        bounds = np.flatnonzero(on_path)
        return Edges(bounds[:-1], bounds[1:], best_pieces[bounds[1:]])

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as piece ids, with byte fallback for out-of-vocabulary characters."""
        code_points, offsets = to_code_points(words)
        edges = self._matcher.edges(code_points, offsets)
        single_char_starts = edges.starts[edges.ends - edges.starts == 1]
        oov_starts = np.flatnonzero(
            np.bincount(single_char_starts, minlength=len(code_points)) == 0
        )
        fallback_edges = (
            oov_starts,
            oov_starts + 1,
            np.full_like(oov_starts, self._unknown),
        )
        path = self._path(
            Edges(*map(np.append, edges, fallback_edges)), len(code_points)
        )

        data = Texts.of(words).data
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_unknown = path.pieces == self._unknown
        counts = np.where(
            is_unknown, byte_offsets[path.ends] - byte_offsets[path.starts], 1
        )
        ids = path.pieces.astype(np.int32).repeat(counts)
        oov_bytes = data[
            expand_ranges(byte_offsets[path.starts[is_unknown]], counts[is_unknown])
        ]
        ids[ids == self._unknown] = self._byte_ids[oov_bytes]
        return to_list_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(path.starts, offsets)]
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of piece ids to bytes."""
        ids, offsets = from_list_array(sequences)
        ids = np.where(
            (ids >= 0) & (ids < len(self._scores)), ids, self._unknown
        ).astype(np.int32)
        data, piece_offsets = Texts.of(self._surfaces.take(ids))
        texts = Texts(data, piece_offsets[offsets]).to_arrow().to_pylist()
        dummy_prefix = b" " if self._leading_space else b""
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in texts], pa.binary()
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless BPE or unigram model whose pieces do not cross word boundaries.

    The model must use byte fallback and have no normalization or user-defined pieces.
    Unsupported models raise ValueError.
    """
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    vocab = {
        piece_id: piece.piece.replace(SPACE_MARK, " ")
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == piece_types.NORMAL
    }
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer.byte_fallback
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
        or any(" " in piece_text.lstrip(" ") for piece_text in vocab.values())
    ):
        raise ValueError(f"{path} is not a lossless model with pieces within words")
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}
    return PieceModel(
        vocab,
        scores=np.array([piece.score for piece in proto.pieces]),
        byte_ids=np.array([piece_to_id[f"<0x{value:02X}>"] for value in range(256)]),
        unknown_id=trainer.unk_id,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        leading_space=normalizer.add_dummy_prefix,
    )
