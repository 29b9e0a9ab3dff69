"""Token counts under a unigram model (Kudo, 2018), computed by dynamic programming over a trie.

Each task inserts the distinct pre-tokens of its texts into a trie, one level at a time. A node's forward score is the
score of the best segmentation of its prefix, so it is computed once for all pre-tokens that share that prefix. A
pre-token's terminal node stores its token count.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import segment_sums
from sparkbi.llm.texts import (
    Texts,
    get_byte_buffers,
    split_distinct_parts,
    select_id_and_text,
    map_texts,
)

# SentencePiece's whitespace marker, and its log-probability penalty for unknown pieces relative to the rarest piece.
SPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0

# The more text a trie covers, the more duplicate pre-tokens it can skip.
_BYTES_PER_TRIE = 16 * 1024 * 1024
_NO_PIECE, _ROOT = 0, 1

# Vectorization isn't worth the overhead on levels with this few branches, such as the tail of a very long pre-token.
_BRANCH_THRESHOLD = 8


@dataclass(frozen=True)
class _PieceMatcher:
    """A state machine that matches bytes against the vocabulary. Each state represents a prefix of a piece."""

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[str, float]) -> "_PieceMatcher":
        fallback_score = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.replace(SPACE_MARKER, " ").encode(): score
            for piece, score in vocabulary.items()
        }
        edges, terminal_scores = {}, {}
        for piece, score in pieces.items():
            state = _ROOT
            for byte in piece:
                state = edges.setdefault(state * 256 + byte, len(edges) + _ROOT + 1)
            terminal_scores[state] = score
        scores = np.full(len(edges) + _ROOT + 1, -np.inf)
        scores[list(terminal_scores)] = list(terminal_scores.values())
        return cls(*np.array(sorted(edges.items())).T.copy(), scores)

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each row of match states by that row's next byte."""
        rows, columns = np.nonzero(states)
        edge_keys = states[rows, columns] * 256 + next_bytes[rows]
        edge_idx = np.minimum(self.edges.searchsorted(edge_keys), len(self.edges) - 1)
        next_states = np.full_like(states, _NO_PIECE)
        next_states[rows, columns] = np.where(
            self.edges[edge_idx] == edge_keys, self.targets[edge_idx], _NO_PIECE
        )
        return next_states

    def follow(
        self, branches: list[tuple[bytes, list[tuple[int, float, int]]]]
    ) -> list[int]:
        """Return the final token count of each branch, given its remaining bytes and its active matches."""
        edges = dict(zip(self.edges.tolist(), self.targets.tolist()))
        scores = self.scores.tolist()
        counts = []
        for suffix, matches in branches:
            for byte in suffix:
                matches = [
                    (target, forward, n)
                    for state, forward, n in matches
                    if (target := edges.get(state * 256 + byte))
                ]
                candidates = [
                    (forward + scores[state], n + 1) for state, forward, n in matches
                ]
                matches.append((_ROOT, *max(candidates, key=itemgetter(0))))
            counts.append(matches[-1][2])
        return counts


def read_vocabulary(model_file: str | None = None) -> dict[str, float]:
    """Load the pieces and log-probabilities of a SentencePiece model, by default from ``$TOKENIZER_DIR``.

    BPE models store ranks instead of probabilities, so theirs are estimated from the piece order using Zipf's law.
    """
    path = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = list(range(model.vocab_size()))
    piece_ids = np.flatnonzero(
        ~np.any([is_special(piece_ids) for is_special in special_checks], axis=0)
    ).tolist()
    scores = np.array(model.get_score(piece_ids))
    if np.all(scores == scores.round()):
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(model.id_to_piece(piece_ids), scores.tolist()))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for the most likely segmentation of each full text.

    As in SentencePiece, each text gets a leading space, a pre-token is a run of spaces plus the text up to the next
    space, and out-of-vocabulary characters fall back to one token per byte. Ties go to the segmentation with the
    longest final piece. Null and empty texts have no tokens. Duplicate rows and rows with a null id are counted like
    any other, and other columns are ignored. No shuffle is required.
    """
    matcher = _PieceMatcher.of(vocabulary)

    def process_slice(texts: Texts) -> dict:
        is_space = texts.data == ord(" ")
        pretokens, indices, offsets = split_distinct_parts(
            texts, is_space & ~np.roll(is_space, 1)
        )
        counts = _count_tokens_per_pretoken(pretokens, matcher)
        return {
            "n_pretokens": np.diff(offsets),
            "n_tokens": segment_sums(counts[indices], offsets),
        }

    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARKER), F.lit(" "))
    )
    df = select_id_and_text(docs).withColumn(
        "text", F.when(F.col("text") != "", prefixed_text).otherwise("")
    )
    return map_texts(
        df, process_slice, "n_pretokens bigint, n_tokens bigint", _BYTES_PER_TRIE
    )


def _count_tokens_per_pretoken(
    pretokens: pa.Array, matcher: _PieceMatcher
) -> np.ndarray:
    """Return the token count of each pre-token.

    Each row is a trie node at the current depth. Each column is a candidate piece that may still end at or below that
    node, tracked by its match state and by the forward score and token count of the ancestor where it started.
    """
    data, offsets = get_byte_buffers(pretokens)
    final_counts = np.zeros(len(pretokens), np.int32)
    pending, nodes = np.arange(len(pretokens)), np.zeros(len(pretokens), np.int64)
    states, forward, counts = (
        np.full((1, 1), _ROOT),
        np.zeros((1, 1)),
        np.zeros((1, 1), np.int32),
    )
    depth = 0
    while len(pending) > _BRANCH_THRESHOLD:
        children, nodes = np.unique(
            nodes * 256 + data[offsets[pending] + depth], return_inverse=True
        )
        parents = children >> 8
        states, forward, counts = (
            matcher.advance(states[parents], children & 255),
            forward[parents],
            counts[parents],
        )
        path_scores = forward + matcher.scores[states]
        best_idx = np.arange(len(children)), path_scores.argmax(axis=1)
        is_active = states.any(axis=0)
        states = np.column_stack([states[:, is_active], np.full(len(children), _ROOT)])
        forward = np.column_stack([forward[:, is_active], path_scores[best_idx]])
        counts = np.column_stack([counts[:, is_active], counts[best_idx] + 1])
        depth += 1
        is_terminal = offsets[pending] + depth == offsets[pending + 1]
        final_counts[pending[is_terminal]] = counts[nodes[is_terminal], -1]
        pending, nodes = pending[~is_terminal], nodes[~is_terminal]
    suffixes = (data[offsets[i] + depth : offsets[i + 1]].tobytes() for i in pending)
    matches = (
        list(zip(states[node].tolist(), forward[node].tolist(), counts[node].tolist()))
        for node in nodes
    )
    final_counts[pending] = matcher.follow(list(zip(suffixes, matches)))
    return final_counts
