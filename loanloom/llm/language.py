"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random bipolar (+1/-1) vector. An n-gram vector binds its letter vectors
by rotating each by its position and multiplying them element-wise. A text's profile bundles (sums)
its n-gram vectors, and a language's prototype bundles the profiles of its texts. A text is assigned
the language whose prototype has the highest cosine similarity to its profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays
from loanloom.llm.batches import iter_chunks, make_text_udf, to_utf8

UNDETERMINED = "und"
# All prototypes are sent to every task, so a corpus with more labels than this is rejected.
MOST_LANGUAGES = 2000

# Profiles are scaled to this L2 norm and summed as integers, so the sum is order-independent.
_PROFILE_LENGTH = 2**16
# Number of texts and n-grams processed per matrix multiplication.
_TEXT_BATCH_SIZE = 96
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profile vectors. `dimensions` must be a multiple of 64."""

    dimensions: int = 2048
    letters: int = 3
    seed: int = 0

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each binary text, or a zero vector if it has no letters."""
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return _l2_normalize(np.vstack([self._bundles(batch) for batch in batches]))

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return the letter vectors, bit-packed into 64-bit words. A set bit represents -1."""
        seeds = arrays.mix64(code_points.astype(np.uint64) + np.uint64(self.seed << 32))
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        return arrays.mix64(seeds[:, None] + word_indices * arrays.GOLDEN_GAMMA)

    def _bundles(self, texts: pa.Array) -> np.ndarray:
        """Sum each text's n-gram vectors, weighting each distinct n-gram by ceil(sqrt(count))."""
        alphabet, letter_ids, offsets = _encode_letters(texts)
        ngram_counts = np.maximum(np.diff(offsets) - self.letters + 1, 0)
        starts = arrays.concat_ranges(offsets[:-1], ngram_counts)
        text_ids = np.repeat(range(len(texts)), ngram_counts)
        ngram_ids = letter_ids[starts]
        num_distinct = len(alphabet)
        for position in range(1, self.letters):
            extended_ids = ngram_ids * len(alphabet) + letter_ids[starts + position]
            unique_ids, ngram_ids = _factorize(
                extended_ids, num_distinct * len(alphabet)
            )
            num_distinct = len(unique_ids)
        ngram_starts = np.zeros(num_distinct, np.int64)
        ngram_starts[ngram_ids] = starts
        flat_indices, term_freqs = np.unique(
            ngram_ids * len(texts) + text_ids, return_counts=True
        )
        damped_freqs = np.ceil(np.sqrt(term_freqs))

        letter_vectors = self.letter_bits(alphabet)
        rotated = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(self.letters)
        ]
        bundles = np.zeros((len(texts), self.dimensions))
        for first_id in range(0, num_distinct, _NGRAM_BATCH_SIZE):
            batch_starts = ngram_starts[first_id : first_id + _NGRAM_BATCH_SIZE]
            ngram_bits = np.bitwise_xor.reduce(
                [
                    vectors[letter_ids[batch_starts + i]]
                    for i, vectors in enumerate(rotated)
                ]
            )
            low, high = np.searchsorted(
                flat_indices,
                np.array([first_id, first_id + len(batch_starts)]) * len(texts),
            )
            weights = np.zeros((len(batch_starts), len(texts)), np.float32)
            weights.flat[flat_indices[low:high] - first_id * len(texts)] = damped_freqs[
                low:high
            ]
            sign_bits = np.unpackbits(ngram_bits.view(np.uint8), axis=1).astype(
                np.float32
            )
            bundles += weights.sum(axis=0)[:, None] - 2 * (weights.T @ sign_bits)
        return bundles


@dataclass(frozen=True)
class LanguagePrototypes:
    """The sorted `languages` and a unit-length prototype vector for each."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    vectors: np.ndarray

    @classmethod
    def of(cls, encoder: ProfileEncoder, profile_sums: pa.Table) -> Self:
        """Build prototypes from a table of each `lang` and the `total` of its profiles."""
        profile_sums = profile_sums.sort_by("lang")
        totals = (
            profile_sums["total"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, encoder.dimensions)
        )
        return cls(
            encoder,
            tuple(profile_sums["lang"].to_pylist()),
            _l2_normalize(totals.astype(float)),
        )

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return the `lang` and `score` of the nearest prototype for each binary text."""
        profiles = self.encoder.profiles(texts)
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        similarities = np.column_stack([profiles @ self.vectors.T, undetermined_scores])
        best_indices = similarities.argmax(axis=1)
        scores = np.where(
            best_indices < len(self.languages), similarities.max(axis=1).clip(0, 1), 0
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.records(lang=labels.take(best_indices), score=scores.round(12))


def fit_language_prototypes(
    docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguagePrototypes:
    """Fit one prototype per `lang` in a single pass over the labeled `text` values.

    Rows with a null language or no letters are ignored. Duplicate rows each contribute.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_chunks(batches, "text"):
            profiles = np.rint(
                encoder.profiles(chunk["text"]) * _PROFILE_LENGTH
            ).astype(np.int64)
            for lang, profile in zip(chunk["lang"].to_pylist(), profiles):
                if profile.any():
                    totals[lang] = totals.get(lang, 0) + profile
        for lang, total in totals.items():
            dim_indices = np.arange(len(total))
            yield pa.record_batch(
                {"lang": [lang] * len(total), "place": dim_indices, "value": total}
            )

    labeled_df = docs.select(
        F.col("lang").cast("string"), to_utf8("text").alias("text")
    ).dropna()
    if labeled_df.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(
            f"the documents have more than {MOST_LANGUAGES} different languages"
        )
    profile_sums_df = (
        labeled_df.mapInArrow(sum_by_language, "lang string, place long, value long")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "total"
            )
        )
    )
    return LanguagePrototypes.of(encoder, profile_sums_df.toArrow())


def detect_language(text: Column | str, prototypes: LanguagePrototypes) -> Column:
    """Return a struct of the predicted `lang` and its `score`, the cosine similarity floored at 0.

    Null texts and texts without letters get `und` with score 0, as do all texts if there are no
    prototypes. Ties go to the first language in sorted order.
    """
    return make_text_udf(prototypes.nearest, "struct<lang: string, score: double>")(
        text
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts, returning distinct code points, indices into them and text offsets.

    Texts are lowercased and padded with a space at both ends. Runs of non-letters become one space.
    """
    padded_texts = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    offsets = arrays.counts_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    alphabet, char_ids = _factorize(code_points, int(code_points.max()) + 1)
    is_letter = np.array(
        [chr(code_point).isalpha() for code_point in alphabet.tolist()]
    )[char_ids]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    letter_ids = np.where(is_letter, char_ids, np.searchsorted(alphabet, ord(" ")))[
        keep_indices
    ]
    return alphabet, letter_ids, np.searchsorted(keep_indices, offsets)


def _factorize(values: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices. All `values` must be below `upper_bound`."""
    if upper_bound > 4 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(upper_bound, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
