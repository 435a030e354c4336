"""Test language profiles against a reference implementation and accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import language, queries
from loanloom.llm.language import (
    ProfileEncoder,
    detect_language,
    fit_language_prototypes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    binary,
    collect_by_id,
    corpus,
    create_corpus,
    prose,
    stored,
)


def detect_languages(docs, prototypes) -> list:
    predictions_df = docs.select(
        "text", detect_language("text", prototypes).alias("guess")
    )
    return predictions_df.select("text", "guess.*").collect()


@pytest.mark.parametrize("letters", [1, 3, 4])
def test_profile_matches_reference_ngram_encoding(letters):
    encoder = ProfileEncoder(dimensions=256, letters=letters)
    texts = ["The cat, THE hat!", "ab", "Größe 12 字母 ", prose(1, 3000)]
    for text, profile in zip(texts, encoder.profiles(binary(texts))):
        normalized, expected = re.sub(r"[\W\d_]+", " ", f" {text.lower()} "), np.zeros(
            256
        )
        ngrams = Counter(
            normalized[i : i + letters] for i in range(len(normalized) - letters + 1)
        )
        for ngram, count in ngrams.items():
            bits = encoder.letter_bits(np.array(list(map(ord, ngram))))
            vectors = 1.0 - 2 * np.unpackbits(bits.view(np.uint8), axis=1)
            rotated = [
                np.roll(vector, 64 * position)
                for position, vector in enumerate(vectors)
            ]
            expected += math.ceil(count**0.5) * np.prod(rotated, axis=0)
        assert profile == pytest.approx(expected / np.linalg.norm(expected))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    results = collect_by_id(queries.document_languages(spark, medium_dir))
    is_correct = []
    for doc in stored(medium_dir, "documents"):
        row = results[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id: int) -> str:
        return "hidden" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "seen"

    rows = [
        (n, "кошка" if get_label(n) == "hidden" else "cat", get_label(n), "web")
        for n in range(30)
    ]
    create_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in results} == {"seen"}


def test_language_is_undetermined_only_for_texts_without_letters(odd_docs):
    results = detect_languages(odd_docs, fit_language_prototypes(odd_docs))
    assert len(results) == len(EDGE_CASE_ROWS)
    for text, lang, score in results:
        if any(map(str.isalpha, text or "")):
            assert lang in ("de", "en") and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_ties_are_broken_alphabetically(spark):
    docs = create_corpus(spark, [(1, "same", "fr", "web"), (2, "same", "es", "web")])
    results = [
        (row.lang, row.score)
        for row in detect_languages(docs, fit_language_prototypes(docs))
    ]
    assert results == [("es", pytest.approx(1))] * 2


def test_empty_tables(spark, no_docs):
    empty_prototypes = fit_language_prototypes(no_docs)
    assert detect_languages(no_docs, empty_prototypes) == []
    assert [
        tuple(row) for row in detect_languages(corpus(spark, ["a"]), empty_prototypes)
    ] == [("a", "und", 0)]


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_language_prototypes(odd_docs)
