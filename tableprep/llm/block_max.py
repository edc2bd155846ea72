"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011).

Vectors are partitioned into blocks by id. Each term's postings are stored by block, with the maximum weight per block.
These maxima give an upper bound on the cosine similarity between a query and any vector in a block. Blocks are scanned
in descending order of this bound, and the search stops at the first block that can't improve the current top k.
"""

from typing import NamedTuple

import numpy as np

_BLOCK = 64

# Round cosine similarities so that floating-point summation order doesn't break ties.
_DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Block-max inverted index. A *cell* holds the postings of one term in one block."""

    maxima: np.ndarray  # maximum weight per (term, block)
    cell_starts: np.ndarray
    places: np.ndarray  # offset of each posting's vector within its block
    weights: np.ndarray

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` nearest vectors, most similar first.

        Vectors that share no term with the query are excluded. Ties are broken by scan order.
        """
        upper_bounds = np.round(weights @ self.maxima[terms], _DECIMALS)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")
        vector_ids = np.zeros(0, np.int64)
        similarities = np.zeros(0)
        threshold = 0.0
        batch_size = 1
        while len(
            pending_blocks := pending_blocks[upper_bounds[pending_blocks] > threshold]
        ):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            scores = self._scores(terms, weights, blocks)
            candidates = np.flatnonzero(scores > threshold)
            vector_ids = np.concatenate(
                [
                    vector_ids,
                    blocks[candidates // _BLOCK] * _BLOCK + candidates % _BLOCK,
                ]
            )
            similarities = np.concatenate([similarities, scores[candidates]])
            top_k = np.argsort(-similarities, kind="stable")[:k]
            vector_ids = vector_ids[top_k]
            similarities = similarities[top_k]
            threshold = similarities[-1] if len(top_k) == k else 0.0
        return vector_ids, similarities

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the query's cosine similarity with every vector in ``blocks``, in the given block order."""
        cells = (terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        starts = self.cell_starts[cells]
        sizes = self.cell_starts[cells + 1] - starts
        postings = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(
            sizes.sum()
        )
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(cells)), sizes), len(blocks)
        )
        products = weights[term_idx] * self.weights[postings]
        return np.bincount(
            block_idx * _BLOCK + self.places[postings], products, len(blocks) * _BLOCK
        ).round(_DECIMALS)


def build_index(
    vector_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
) -> BlockMaxIndex:
    """Build an index from postings with positive weights. Pruning works best when similar vectors have nearby ids."""
    n_blocks = vector_ids.max(initial=0) // _BLOCK + 1
    cells = terms * n_blocks + vector_ids // _BLOCK
    maxima = np.zeros(n_terms * n_blocks)
    np.maximum.at(maxima, cells, weights)
    order = np.argsort(cells, kind="stable")
    cell_starts = np.searchsorted(cells[order], np.arange(len(maxima) + 1))
    offsets_in_block = (vector_ids[order] % _BLOCK).astype(np.uint8)
    return BlockMaxIndex(
        maxima.reshape(n_terms, n_blocks), cell_starts, offsets_in_block, weights[order]
    )
