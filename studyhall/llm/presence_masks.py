"""Top-k retrieval within a shard, pruning documents by which query terms they contain.

Each term has a bitmap over the shard's documents. Transposing the query terms' bitmaps gives each document a presence
mask, and documents are grouped by mask. A group's scores are bounded by the sum of its terms' maximum scores. Groups
are scored in descending order of that upper bound, stopping once it falls below the current k-th best score.
"""

import numpy as np
import pyarrow as pa

from studyhall.llm.arrays import changes, stable_argsort

# Initial scoring batch size, which doubles after each batch, and the cap on document-term pairs per batch.
_FIRST_RUN, _MOST_CELLS = 64, 1 << 20

_SHIFTS = np.arange(8, dtype=np.uint8)[:, None]
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


class TermBitmaps:
    """Bitmap index over a shard's terms. ``scored`` counts the documents scored across all searches."""

    def __init__(
        self,
        documents: int,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
    ):
        """Index the postings. Term n covers ``offsets[n]:offsets[n + 1]``: ascending ``doc_indices`` with impacts."""
        self.documents = documents
        self.scored = 0
        self._impacts = impacts
        self._maxima = np.maximum.reduceat(impacts, offsets[:-1])
        self._bitmaps = np.zeros((len(offsets) - 1, -(-documents // 64)), "<u8")
        word_indices = np.repeat(
            np.arange(0, self._bitmaps.size, self._bitmaps.shape[1]), np.diff(offsets)
        ) + (doc_indices >> 6)
        starts = np.flatnonzero(changes(word_indices))
        self._bitmaps.ravel()[word_indices[starts]] = np.bitwise_or.reduceat(
            _bit_mask(doc_indices), starts
        )
        # Store the posting offset of each 64-bit word, so that a popcount locates a document's impact.
        self._postings_before = np.zeros(self._bitmaps.shape, np.int32)
        self._postings_before.ravel()[word_indices[starts]] = starts

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring above 0, breaking ties by lowest index."""
        candidates, bounds = self._by_mask(terms, weights * self._maxima[terms])
        doc_indices = candidates[:0]
        scores = bounds[:0]
        threshold = 1
        batch_size = _FIRST_RUN
        while count := np.count_nonzero(
            bounds[: min(batch_size, _MOST_CELLS // len(terms) + 1)] >= threshold
        ):
            doc_indices = np.concatenate([doc_indices, candidates[:count]])
            scores = np.concatenate(
                [scores, self._scores(terms, weights, candidates[:count])]
            )
            top_k = np.lexsort((doc_indices, -scores))[
                : min(k, np.count_nonzero(scores))
            ]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            candidates = candidates[count:]
            bounds = bounds[count:]
            threshold = scores[-1] if len(scores) == k else 1
            batch_size = 2 * count
        return doc_indices, scores

    def _by_mask(
        self, terms: np.ndarray, max_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all document indices and their score upper bounds, grouped by mask in descending bound order."""
        mask_bytes = -(-len(terms) // 8)
        masks = np.empty((self.documents, mask_bytes), np.uint8)
        for byte in range(mask_bytes):
            bitmaps = self._bitmaps[terms[8 * byte : 8 * byte + 8]].view(np.uint8)
            present = np.unpackbits(
                bitmaps, axis=1, count=self.documents, bitorder="little"
            )
            masks[:, byte] = np.bitwise_or.reduce(
                present << _SHIFTS[: len(present)], axis=0
            )
        groups = pa.Array.from_buffers(
            pa.binary(mask_bytes), len(masks), [None, pa.py_buffer(masks)]
        ).dictionary_encode()

        unique_masks = np.frombuffer(
            groups.dictionary.buffers()[1],
            np.uint8,
            mask_bytes * len(groups.dictionary),
        )
        byte_bounds = (
            np.pad(max_scores, (0, -len(terms) % 8)).reshape(mask_bytes, 8)
            @ _BITS_OF_BYTE.T
        )
        bounds = sum(
            byte_bounds[byte].take(unique_masks[byte::mask_bytes])
            for byte in range(mask_bytes)
        )
        group_ranks = np.empty(len(bounds), np.int64)
        group_ranks[np.argsort(-bounds)] = np.arange(len(bounds))
        group_ids = groups.indices.to_numpy()
        doc_order = stable_argsort(group_ranks[group_ids])
        return doc_order, bounds[group_ids[doc_order]]

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        self.scored += len(doc_indices)
        word_indices = terms[:, None] * self._bitmaps.shape[1] + (doc_indices >> 6)
        bits = _bit_mask(doc_indices)
        words = self._bitmaps.take(word_indices)
        postings = self._postings_before.take(word_indices) + np.bitwise_count(
            words & bits - 1
        )
        return weights @ np.where(
            words & bits, self._impacts.take(postings, mode="clip"), 0
        )


def _bit_mask(doc_indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (doc_indices & 63).astype(np.uint64)
