"""Test toxicity accuracy on held-out documents and sentence localization from document labels."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from loanloom.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    binary,
    collect_by_id,
    corpus,
    prose,
    stored,
)

# Nonsense words that stand in for real insults.
INSULTS = ["zorkish", "zorkishly", "quexwit", "blyxnoid"]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def make_toxic_text(seed: int, insult: str) -> tuple[str, str]:
    """Return `(text, sentence)`, where `sentence` is the only toxic sentence in `text`."""
    sentence = f"{prose(seed, 3)} {insult} {prose(seed + 1, 2)}"
    return f"Ça {prose(seed + 2, 45)} {sentence}!\n{prose(seed + 3, 60)}", sentence


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    texts = [make_toxic_text(10 * n, rng.choice(INSULTS))[0] for n in range(80)]
    texts += [f"Ça {prose(5000 + n, rng.randint(10, 400))}" for n in range(320)]
    return corpus(spark, texts), labels(spark, [(n, int(n < 80)) for n in range(400)])


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_accuracy_on_held_out_documents(spark, large_dir):
    results = collect_by_id(queries.toxicity_scores(spark, large_dir))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row for row in stored(large_dir, "labels") if results[row["doc_id"]]["held_out"]
    ]
    actual = np.array([row["toxic"] for row in held_out])
    predicted = np.array([results[row["doc_id"]]["predicted"] for row in held_out])
    assert predicted[actual == 1].mean() > 0.9
    assert predicted[actual == 0].mean() < 0.01


def test_locates_toxic_sentence(model):
    cases = [
        make_toxic_text(9000 + 10 * n, insult)
        for n, insult in enumerate([*INSULTS, "ZORKISHNESS"])
    ]
    for (text, sentence), prediction in zip(
        cases, model.judge(binary(t for t, _ in cases)).tolist()
    ):
        (toxic_span,) = prediction["offending"]
        assert (
            text.encode()[toxic_span["start"] : toxic_span["end"]].decode() == sentence
        )
        assert prediction["score"] >= toxic_span["score"] > 0.5


def test_document_score_is_noisy_or_of_sentence_scores(model):
    noisy_or_model = replace(model, bias=-12.0, dilution=0.0, leak=-np.inf)
    sentences = ["ba zorkish co", "de fi", "quexwit gu"]
    *sentence_scores, doc_score = (
        noisy_or_model.judge(binary([*sentences, ". ".join(sentences)]))
        .field("score")
        .tolist()
    )
    assert sentence_scores[0] > 0 == sentence_scores[1]
    assert doc_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def test_training_on_capped_sample_is_independent_of_partitioning(examples):
    docs, labels_df = examples
    config = TrainingConfig(sample_rows=300, most_entries=300)
    model_a, model_b = (
        fit_toxicity_model(docs.repartition(n), labels_df, config) for n in (2, 5)
    )
    assert model_a.weights.tolist() == model_b.weights.tolist()
    scores = (
        model_a.judge(binary(["you zorkish quexwit", prose(1, 50)]))
        .field("score")
        .tolist()
    )
    assert scores[0] > 0.5 > scores[1]


def test_edge_case_rows_are_non_toxic_regardless_of_length(odd_docs, no_docs, model):
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    no_words_df = odd_docs.filter("doc_id BETWEEN 2 AND 5").select(
        score_toxicity("text", model)
    )
    leak_prob = pytest.approx(1 / (1 + np.exp(-model.leak)))
    assert [tuple(prediction) for (prediction,) in no_words_df.collect()] == [
        (leak_prob, [])
    ] * 4
    assert drop_toxic(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 1), (7, 1)],
        [(None, 1), (1, None), (2, 1), (2, 0), (3, 0), (5, 0), (99, 1)],
    ],
)
def test_uninformative_labels_flag_no_documents(spark, odd_docs, rows):
    model = fit_toxicity_model(odd_docs, labels(spark, rows))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
