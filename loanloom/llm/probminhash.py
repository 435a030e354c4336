"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions".
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from loanloom.llm import arrays

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, stored as hashes sorted within each text.

    A shingle that occurs n times has weight 1 + ln(n), so a repeated phrase can't dominate a text.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build shingles of `shingle_size` words from binary `texts`.

        A shorter text yields a single shingle. So does a text without words, hashed as raw bytes.
        """
        data, text_offsets = arrays.concat_texts(texts)
        words = arrays.TokenizedTexts.of(data, text_offsets)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that no shingle crosses into the next one.
        text_starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
        padded = np.zeros(words.offsets[-1] + shingle_size * len(texts), np.uint64)
        padded[arrays.concat_ranges(text_starts, word_counts)] = words.hashes()
        wordless_ids = np.flatnonzero(word_counts == 0)
        byte_lengths = np.diff(text_offsets)[wordless_ids]
        padded[text_starts[wordless_ids]] = arrays.hash_spans(
            data, text_offsets[wordless_ids], byte_lengths
        )

        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        hashes = arrays.hash_sequences(
            padded, arrays.concat_ranges(text_starts, shingle_counts), shingle_size
        )
        shingle_offsets = arrays.counts_to_offsets(shingle_counts)
        for start, stop in zip(shingle_offsets, shingle_offsets[1:]):
            hashes[start:stop].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[shingle_offsets[:-1]] = True
        distinct_indices = np.flatnonzero(is_first)
        weights = 1 + np.log(np.diff(distinct_indices, append=len(hashes)))
        return cls(
            hashes[distinct_indices],
            weights,
            np.searchsorted(distinct_indices, shingle_offsets),
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute each text's signature: the hash of the first shingle to arrive in each slot.

        Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, and
        each arrival lands in a random slot. The chance that two texts match in a slot equals their
        probability Jaccard similarity. A shingle stops once its arrival time exceeds that of every
        slot of its text. Most stop immediately, so the cost per text is about shingles + slots
        rather than shingles * slots.
        """
        num_texts = len(self.offsets) - 1
        min_arrivals = np.full(num_texts * num_slots, np.inf)
        min_hashes = np.zeros(num_texts * num_slots, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_ids = arrays.offsets_to_group_ids(self.offsets)
        last_arrivals = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            # Draw more arrivals per iteration as fewer shingles remain active.
            draw_indices = np.arange(
                num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64
            )[:, None]
            random_bits = arrays.mix64(hashes + draw_indices * arrays.GOLDEN_GAMMA)
            wait_times = -np.log(
                ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
            )
            arrivals = last_arrivals + np.cumsum(wait_times, axis=0) / rates
            slot_indices = text_ids * num_slots + (
                (random_bits.view(np.int64) & 0xFFFFFF) * num_slots >> 24
            )
            np.minimum.at(min_arrivals, slot_indices.ravel(), arrivals.ravel())
            min_indices = np.flatnonzero(min_arrivals[slot_indices] == arrivals)
            min_hashes[slot_indices.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            stop_limits = min_arrivals.reshape(num_texts, num_slots).max(axis=1)
            active = np.flatnonzero(arrivals[-1] < stop_limits[text_ids])
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_arrivals = arrivals[-1][active]
            num_draws = num_draws + len(draw_indices)
        return min_hashes.reshape(num_texts, num_slots)

    def upper_bounds(self) -> np.ndarray:
        """Return an upper bound on `similarity` for every pair in a small batch of texts.

        The bound is the shared shingles' fraction of the total weight, using the larger weight of
        each shingle. It is exact when no shingle repeats. Two matrix products compute it for all
        pairs at once.
        """
        num_texts = len(self.offsets) - 1
        text_ids = arrays.offsets_to_group_ids(self.offsets)
        order = np.argsort(self.hashes, kind="stable")
        is_first = np.append(True, np.diff(self.hashes[order]) != 0)
        is_shared = ~(is_first & np.roll(is_first, -1))
        order = order[is_shared]
        shingle_ids = np.cumsum(is_first[is_shared]) - 1
        shared_counts, shared_weights = np.zeros((2, num_texts, num_texts))
        for batch_start in range(
            0, shingle_ids.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE
        ):
            batch = slice(
                *np.searchsorted(
                    shingle_ids, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
                )
            )
            weights = np.zeros((num_texts, shingle_ids[batch][-1] - batch_start + 1))
            weights[text_ids[order[batch]], shingle_ids[batch] - batch_start] = (
                self.weights[order[batch]]
            )
            indicators = np.sign(weights)
            shared_counts += indicators @ indicators.T
            shared_weights += weights @ indicators.T
        total_weights = np.add.reduceat(self.weights, self.offsets[:-1])
        return (shared_weights + shared_weights.T - shared_counts) / (
            total_weights + total_weights[:, None] - shared_counts
        )

    def dues(self, threshold: float) -> np.ndarray:
        """Return each text's contribution to the minimum shingle overlap needed to reach `threshold`.

        Two texts must share at least as many shingles as the sum of their contributions. With c
        shared shingles, at least n1 + n2 - 2c of the weight w1 + w2 - c in `upper_bounds` is not
        shared, where n is a text's shingle count. That fraction must not exceed 1 - `threshold`.
        """
        total_weights = np.add.reduceat(self.weights, self.offsets[:-1])
        return (np.diff(self.offsets) - (1 - threshold) * total_weights) / (
            1 + threshold
        )

    def similarity(self, left_id: int, right_id: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts, given by index.

        This is the sum, over shared shingles d, of 1 / sum(max(x(e) / x(d), y(e) / y(d))), where the
        inner sum is over all shingles e. When no shingle repeats, it is the plain Jaccard similarity.
        """
        left, right = (
            slice(*self.offsets[text_id : text_id + 2])
            for text_id in (left_id, right_id)
        )
        right_hashes = self.hashes[right]
        match_indices = np.minimum(
            np.searchsorted(right_hashes, self.hashes[left]), len(right_hashes) - 1
        )
        is_shared = right_hashes[match_indices] == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][match_indices[is_shared]]
        # The max is the x term for shingles whose x / y ratio exceeds that of d, else the y term.
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_above = self.weights[left].sum() - np.cumsum(x)
        y_below = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_above / x + y_below / y)))
