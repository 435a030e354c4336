"""Toxicity scoring with multiple-instance learning.

Labels mark which documents are toxic, but not where, so each document is treated as a bag of
sentences. A logistic model scores each sentence from its words and word stems, and the scores are
combined by noisy-OR: a document is toxic unless all its sentences are non-toxic. Training end to end
on document labels fits the sentence model, which can then identify the offending sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays
from loanloom.llm.batches import iter_chunks, make_text_udf, to_utf8
from loanloom.llm.descent import minimize_adam
from loanloom.llm.samples import sample_by_hash
from loanloom.llm.staging import StagingArea

THRESHOLD = 0.5

_FEATURE_HASH_BITS = 22
# Byte lengths of the prefixes used as features alongside whole words, to match unseen inflections.
_STEM_BYTES = (4, 5, 6, 7)
_SENTENCE_END_TABLE = bytes(byte in b".!?\n" for byte in range(256))
_TYPICAL_WORD_COUNT = 300
# (lower bound, initial value, upper bound) for the weights, the bias and leak, and the dilution.
# With a dilution above 1, a text repeated twice would score as less toxic than the original.
_WEIGHT_RANGE = (0.0, 0.0, np.inf)
_LOGIT_RANGE = (-16.0, -5.0, -4.0)
_DILUTION_RANGE = (0.0, 0.0, 1.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Training reads at most `sample_rows` labelled documents, sampled by ID hash. It selects up to
    `most_cues` cue features: the top-ranked among those at least `least_lift` times as common in
    toxic documents. The sample is downsampled if needed so that the optimizer holds roughly
    `most_entries` cue occurrences at most. The L1 and L2 penalties apply to the cue weights.
    """

    sample_rows: int = 40_000
    most_cues: int = 20_000
    least_lift: float = 4.0
    most_entries: int = 1_000_000
    l1_penalty: float = 0.1
    l2_penalty: float = 0.3
    steps: int = 250


@dataclass(frozen=True)
class _SentenceBatch:
    """The sentences in a batch of texts, with each one's `text` index, byte range and features.

    `slots` holds the hashed word features and `owners` the sentence index of each. `bulk` is each
    text's log word count, relative to a typical text.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray
    owners: np.ndarray
    bulk: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = arrays.concat_texts(texts)
        words = arrays.TokenizedTexts.of(data, offsets)
        terminators = np.flatnonzero(
            arrays.translate_bytes(data, _SENTENCE_END_TABLE).view(bool)
        )
        bounds = np.unique(np.append(0, np.searchsorted(words.starts, terminators)))
        sentence_ids = arrays.offsets_to_group_ids(bounds)

        hashes = [words.hashes()]
        feature_sentence_ids = [sentence_ids]
        prefixes = arrays.sliding_uint64_view(words.data)[words.starts]
        for stem_length in _STEM_BYTES:
            long_enough = np.flatnonzero(words.lengths >= stem_length)
            hashes.append(
                arrays.mix64(
                    arrays.mask_prefix_bytes(prefixes[long_enough], stem_length)
                )
            )
            feature_sentence_ids.append(sentence_ids[long_enough])
        feature_ids = (
            np.concatenate(hashes) >> np.uint64(64 - _FEATURE_HASH_BITS)
        ).view(np.int64)

        starts = words.starts[bounds[:-1]]
        ends = (words.starts + words.lengths)[bounds[1:] - 1]
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        text_starts = offsets[text_ids]
        log_lengths = np.log((np.diff(words.offsets) + 1) / _TYPICAL_WORD_COUNT)
        return cls(
            text_ids,
            starts - text_starts,
            ends - text_starts,
            feature_ids,
            np.concatenate(feature_sentence_ids),
            log_lengths,
        )

    def with_cues(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches. `cues` must be sorted."""
        matches = np.flatnonzero(np.isin(self.slots, cues, kind="table"))
        pairs = np.unique(
            self.owners[matches] << _FEATURE_HASH_BITS
            | np.searchsorted(cues, self.slots[matches])
        )
        return pairs >> _FEATURE_HASH_BITS, pairs & (2**_FEATURE_HASH_BITS - 1)


@dataclass(frozen=True)
class SentenceModel:
    """A logistic model of sentence toxicity over the hashed features in `cues`.

    Only a sentence containing cues can be toxic, and its log-odds are `bias` plus their `weights`.
    Long texts contain ambiguous words by chance, so `dilution` times the text's relative log length
    is subtracted. `leak` is the log-odds that a text is toxic for a reason no sentence explains.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float = _LOGIT_RANGE[0]
    dilution: float = 0.0
    leak: float = _LOGIT_RANGE[0]

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity `score` and `offending` sentences of each binary text."""
        sentences = _SentenceBatch.of(texts)
        sentence_ids, cue_ids = sentences.with_cues(self.cues)
        matched_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
        text_ids = sentences.text[matched_sentences]
        weight_sums = np.bincount(sentence_ids, self.weights[cue_ids])
        hazards = _logit_to_hazard(
            self.bias + weight_sums - self.dilution * sentences.bulk[text_ids]
        )
        scores = _hazard_to_probability(
            _logit_to_hazard(self.leak) + np.bincount(text_ids, hazards, len(texts))
        )

        sentence_probs = _hazard_to_probability(hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_ids, sentence_probs)
        is_flagged = (scores[text_ids] >= THRESHOLD) & (
            sentence_probs >= np.minimum(max_probs[text_ids], THRESHOLD)
        )
        starts = sentences.starts[matched_sentences[is_flagged]]
        ends = sentences.ends[matched_sentences[is_flagged]]
        offending = arrays.records(
            start=starts, end=ends, score=sentence_probs[is_flagged]
        )
        offending = arrays.group_into_lists(text_ids[is_flagged], len(texts), offending)
        return arrays.records(score=scores, offending=offending)


def score_toxicity(text: Column | str, model: SentenceModel) -> Column:
    """Return a struct column with a text's `score`, from 0 to 1, and its `offending` sentences.

    Offending sentences are those that reach `THRESHOLD`, or the highest-scoring ones if only the
    text as a whole reaches it. Each has a byte range (`start` and exclusive `end`) and a `score`.
    Null texts and texts without words get the leak probability, which is below the threshold.
    """
    sentence_schema = "struct<start: long, end: long, score: double>"
    return make_text_udf(
        model.judge, f"struct<score: double, offending: array<{sentence_schema}>>"
    )(text)


def drop_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Keep rows whose `text`, scored independently, is below `THRESHOLD`. Columns are unchanged."""
    return docs.filter(score_toxicity("text", model)["score"] < THRESHOLD)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SentenceModel:
    """Fit the sentence model to `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Null and unmatched labels are ignored. Duplicate texts count once, and are toxic if any copy is.
    Unless both classes are present, the model has no cues and flags nothing as toxic.
    """
    with StagingArea(docs.sparkSession) as staging:
        sample = staging.write(_sample_labelled_texts(docs, labels, config.sample_rows))
        cues = _select_cue_features(sample, config)
        entry_schema = "struct<sentence: int, cue: int>"
        bag_udf = make_text_udf(
            partial(_build_cue_bags, cues),
            f"struct<bulk: double, entries: array<{entry_schema}>>",
        )
        bags = staging.write(
            sample.select("ticket", "toxic", bag_udf("text").alias("bag"))
        )
        entry_count = bags.agg(F.zeroifnull(F.sum(F.size("bag.entries")))).first()[0]
        downsampled = bags.filter(
            F.pmod("ticket", entry_count // config.most_entries + 1) == 0
        )
        collected_bags = (
            downsampled.select("ticket", "toxic", "bag.*").toArrow().sort_by("ticket")
        )
    return _fit_noisy_or(cues, collected_bags, config)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the distinct texts of up to `max_rows` labelled IDs, with a text hash as `ticket`."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = sample_by_hash(
        valid_labels, F.xxhash64("doc_id", "toxic"), max_rows
    )
    return (
        docs.select("doc_id", to_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("ticket", F.xxhash64("text"))
    )


def _select_cue_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted IDs of the hashed features most associated with toxic documents."""
    toxic_count, clean_count = sample.agg(
        *(F.count_if(F.col("toxic") == label) for label in (1, 0))
    ).first()
    if not toxic_count or not clean_count:
        return np.empty(0, np.int64)
    lift = F.col("toxic") / toxic_count * clean_count / (F.col("clean") + 0.5)
    top_features = (
        sample.mapInArrow(_count_features, "slot long, clean long, toxic long")
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") > 1) & (lift >= config.least_lift))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "slot")
        .limit(config.most_cues)
    )
    return np.sort(top_features.select("slot").toArrow()["slot"].to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in a partition's clean and toxic documents."""
    counts = np.zeros((2, 2**_FEATURE_HASH_BITS), np.int32)
    for chunk in iter_chunks(batches, "text"):
        sentences = _SentenceBatch.of(chunk["text"])
        pairs = np.sort(
            sentences.text[sentences.owners] << _FEATURE_HASH_BITS | sentences.slots
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        labels = chunk["toxic"].to_numpy().astype(np.int64)[pairs >> _FEATURE_HASH_BITS]
        np.add.at(
            counts.ravel(),
            labels << _FEATURE_HASH_BITS | pairs & (2**_FEATURE_HASH_BITS - 1),
            np.int32(1),
        )
    feature_ids = np.flatnonzero(counts.any(axis=0))
    clean_counts, toxic_counts = counts[:, feature_ids].astype(np.int64)
    yield pa.record_batch(
        {"slot": feature_ids, "clean": clean_counts, "toxic": toxic_counts}
    )


def _build_cue_bags(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode each text as its relative log length (`bulk`) and its (sentence, cue) pairs."""
    sentences = _SentenceBatch.of(texts)
    sentence_ids, cue_ids = sentences.with_cues(cues)
    entries = arrays.records(
        sentence=sentence_ids.astype(np.int32), cue=cue_ids.astype(np.int32)
    )
    entries = arrays.group_into_lists(sentences.text[sentence_ids], len(texts), entries)
    return arrays.records(bulk=sentences.bulk, entries=entries)


def _fit_noisy_or(
    cues: np.ndarray, bags: pa.Table, config: TrainingConfig
) -> SentenceModel:
    """Maximize the regularized noisy-OR likelihood of the labels, with non-negative weights."""
    if not len(cues):
        return SentenceModel(cues, np.empty(0))
    entries = bags["entries"].combine_chunks()
    bag_ids = np.repeat(np.arange(len(bags)), entries.value_lengths().to_numpy())
    cue_ids = entries.flatten().field("cue").to_numpy()
    sentence_keys = bag_ids << 32 | entries.flatten().field("sentence").to_numpy()
    unique_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    sentence_bag_ids = unique_keys >> 32
    is_toxic = bags["toxic"].to_numpy() == 1
    log_lengths = bags["bulk"].to_numpy()[sentence_bag_ids]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, dilution, leak) = parameters[:-3], parameters[-3:]
        hazards = _logit_to_hazard(
            bias + np.bincount(sentence_ids, weights[cue_ids]) - dilution * log_lengths
        )
        total_hazards = _logit_to_hazard(leak) + np.bincount(
            sentence_bag_ids, hazards, len(bags)
        )
        grad_totals = np.where(is_toxic, -1 / np.expm1(total_hazards.clip(max=50)), 1.0)
        grad_logits = grad_totals[sentence_bag_ids] * _hazard_to_probability(hazards)
        grad_weights = np.bincount(cue_ids, grad_logits[sentence_ids], len(cues))
        grad_weights = grad_weights + config.l1_penalty + config.l2_penalty * weights
        grad_leak = grad_totals.sum() * _hazard_to_probability(_logit_to_hazard(leak))
        return np.append(
            grad_weights, [grad_logits.sum(), -grad_logits @ log_lengths, grad_leak]
        )

    ranges = [*[_WEIGHT_RANGE] * len(cues), _LOGIT_RANGE, _DILUTION_RANGE, _LOGIT_RANGE]
    lower_bounds, initial_values, upper_bounds = np.transpose(ranges)
    fitted = minimize_adam(
        compute_gradient, initial_values, config.steps, 0.3, lower_bounds, upper_bounds
    )
    *weights, bias, dilution, leak = fitted.tolist()
    nonzero = np.flatnonzero(weights)
    return SentenceModel(
        cues[nonzero], np.array(weights)[nonzero], bias, dilution, leak
    )


def _logit_to_hazard(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, -log P(non-toxic), which are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)
