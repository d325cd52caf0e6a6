"""Shared-prefix Viterbi segmentation, computing one state per node of the words' trie.

Iterating over sorted words is a depth-first traversal of their trie. The best path to a node
depends only on the node's prefix, so the traversal keeps the forward states of the current branch
on a stack, pops back to the next word's common prefix, and computes states only for new nodes.

A unigram model scores a path by its pieces' log probabilities. BPE scores are merge ranks and
cannot be summed, so each transition is checked for validity instead: a sequence of pieces is the
BPE encoding of its text if and only if the same holds for every adjacent pair (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The one valid path to each node is its BPE encoding.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from casemart.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

_NEG_INF = float("-inf")

# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10

_PAIR_CACHE_SIZE = 500_000


class Lattice:
    """Segments words with a SentencePiece model. Each state is a (path score, last piece) tuple."""

    def __init__(self, model: PieceModel) -> None:
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {piece: i for i, (piece, kind) in entries if kind == NORMAL}
        self._byte_ids = {
            int(piece[1:-1], 16): i for i, (piece, kind) in entries if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._longest = max(map(len, self._ids), default=1)
        # Unigram scores are summed in single precision, which determines how near-ties resolve.
        score_type = float if model.is_bpe else np.float32
        self._scores = {
            piece: score_type(model.scores[i]) for piece, i in self._ids.items()
        }
        self._unknown_score = min(self._scores.values(), default=0) - _UNKNOWN_PENALTY
        self._step = self._merge_step if model.is_bpe else self._unigram_step
        self._may_follow: dict[int, bool] = {}

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word."""
        prev_word, states = "", [(0.0, "")]
        for word in sorted_words:
            prefix_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(self._step(word, end, states))
            prev_word = word
            yield self._trace_back(states)

    def _unigram_step(self, word: str, end: int, states: list) -> tuple[float, str]:
        """Return the highest-scoring state at `end`, breaking ties by the longest last piece."""
        best = (_NEG_INF, "")
        for start in range(max(end - self._longest, 0), end):
            piece = word[start:end]
            score = self._scores.get(
                piece, self._unknown_score if len(piece) == 1 else None
            )
            if score is not None and (path_score := states[start][0] + score) > best[0]:
                best = (path_score, piece)
        return best

    def _merge_step(self, word: str, end: int, states: list) -> tuple[float, str]:
        """Return the state of the unique piece ending at `end` that extends a valid BPE path."""
        ids, pair_cache = self._ids, self._may_follow
        for start in range(max(end - self._longest, 0), end - 1):
            piece = word[start:end]
            if piece in ids:
                prev_piece = states[start][1]
                pair_key = ids.get(prev_piece, -1) << 32 | ids[piece]
                if pair_key not in pair_cache:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    pair_cache[pair_key] = self._merged(prev_piece + piece)[-1] == piece
                if pair_cache[pair_key]:
                    return 0.0, piece
        return 0.0, word[end - 1]

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of a piece pair, highest score first, leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        merge_scores = [
            get_score(left + right, _NEG_INF) for left, right in pairwise(text)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NEG_INF:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NEG_INF)
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], _NEG_INF)
        return parts

    def _trace_back(self, states: list) -> list[int]:
        reversed_ids, end = [], len(states) - 1
        while end:
            piece = states[end][1]
            end -= len(piece)
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            else:
                reversed_ids.append(self._unknown_id)
        return reversed_ids[::-1]
