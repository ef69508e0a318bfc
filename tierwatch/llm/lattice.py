"""Subword segmentation lattices and marginal word probabilities.

Pieces are independent, as in Kudo, "Subword regularization" (2018). They are matched as UTF-8
bytes, and every single byte is a piece, so every word has at least one segmentation.
"""

import os
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tierwatch.llm.arrays import sizes_to_bounds, expand_group_indices, run_bounds

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Lattice:
    """Lattices for a batch of words. Word `i` spans nodes `bounds[i]` to `bounds[i + 1] - 1`."""

    bounds: np.ndarray
    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of paths from the word's start to each node."""
        return self._sweep(
            self.source, self.target, weights, self.target - self.bounds[self.word]
        )

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of paths from each node to the word's end."""
        steps = self.bounds[self.word + 1] - self.source
        return self._sweep(self.target, self.source, weights, steps)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path log probabilities one byte at a time, vectorised across all words."""
        order = np.argsort(steps * self.bounds[-1] + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        edge_bounds = run_bounds(targets)
        nodes = targets[edge_bounds[:-1]]
        node_scores = np.zeros(self.bounds[-1])
        for start, stop in pairwise(
            run_bounds(steps[order[edge_bounds[:-1]]]).tolist()
        ):
            edges = slice(edge_bounds[start], edge_bounds[stop])
            path_scores = node_scores[sources[edges]] + weights[edges]
            offsets = edge_bounds[start:stop] - edges.start
            node_scores[nodes[start:stop]] = np.logaddexp.reduceat(path_scores, offsets)
        return node_scores


@dataclass(frozen=True)
class PieceModel:
    """A unigram model of natural log piece probabilities. The last entry is the end-of-text token.

    Pieces are stored in a trie rooted at node 0. For nodes 1, 2, ..., `branches` holds
    256 * parent + byte, and `piece_at` holds the id of the piece ending at that node, or -1.
    """

    branches: pd.Index
    piece_at: np.ndarray
    log_probabilities: np.ndarray

    @staticmethod
    def of(
        weights: Mapping[bytes, float], end_probability: float = 0.001
    ) -> "PieceModel":
        """Build a model from relative weights. A word's first piece includes its leading space.

        Single bytes missing from the vocabulary are added with the minimum weight.
        """
        min_weight = min(weights.values())
        weights = {**{bytes([byte]): min_weight for byte in range(256)}, **weights}
        nodes: dict[int, int] = {}
        terminals = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminals.append(node - 1)
        piece_at = np.full(len(nodes), -1)
        piece_at[terminals] = np.arange(len(terminals))
        probs = np.array(list(weights.values()), float)
        probs = np.append(probs / probs.sum() * (1 - end_probability), end_probability)
        return PieceModel(pd.Index(list(nodes)), piece_at, np.log(probs))

    def lattice(self, words: pa.Array) -> Lattice:
        # The trailing space only reserves an index for the word's last node; no piece may cover it.
        padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        sizes = pc.binary_length(padded).to_numpy()
        bounds, (word, _) = sizes_to_bounds(sizes), expand_group_indices(sizes)
        data = np.frombuffer(padded.buffers()[2], np.uint8)
        source = np.arange(bounds[-1])
        remaining_bytes = bounds[word + 1] - 1 - source
        node = np.zeros_like(source)
        edges = []
        for length in count(1):
            in_bounds = remaining_bytes[source] >= length
            source, node = source[in_bounds], node[in_bounds]
            branch = self.branches.get_indexer(256 * node + data[source + length - 1])
            source = source[branch >= 0]
            node = branch[branch >= 0] + 1
            piece = self.piece_at[node - 1]
            edges.append(np.stack([source, source + length, piece])[:, piece >= 0])
            if not len(source):
                break
        source, target, piece = np.hstack(edges)
        return Lattice(bounds, word[source], source, target, piece)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log probability of each word, marginalised over all its segmentations."""
        lattice = self.lattice(words)
        return lattice.forward(self.log_probabilities[lattice.piece])[
            lattice.bounds[1:] - 1
        ]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting each word by its count."""
        lattice = self.lattice(words)
        weights = self.log_probabilities[lattice.piece]
        forward = lattice.forward(weights)
        backward = lattice.backward(weights)
        edge_scores = forward[lattice.source] + weights + backward[lattice.target]
        edge_counts = (
            np.exp(edge_scores - backward[lattice.bounds[lattice.word]])
            * counts[lattice.word]
        )
        return np.bincount(lattice.piece, edge_counts, len(self.log_probabilities))

    def updated(self, counts: np.ndarray, prior_strength: float) -> "PieceModel":
        """Return the posterior given `counts`, with this model as `prior_strength` pseudo-counts."""
        posterior = counts + prior_strength * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(posterior / posterior.sum()))


def load_pieces(model_file: str | None = None) -> PieceModel:
    """Load the pieces and scores of a SentencePiece model, by default from `TOKENIZER_DIR`.

    Unigram scores are log probabilities and are used directly. BPE scores are negated frequency
    ranks. They are detected by all being integers and converted to probabilities using Zipf's law.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    are_ranks = (scores == scores.round()).all()
    piece_weights = 1 / np.clip(-scores, 1, len(ids)) if are_ranks else np.exp(scores)
    weights: Counter[bytes] = Counter()
    for piece_id, weight in zip(ids, piece_weights, strict=True):
        weights[
            model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        ] += weight
    return PieceModel.of(weights)
