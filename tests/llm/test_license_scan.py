"""Test the license scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap

import pytest

from loanloom.llm import queries
from loanloom.llm.license_scan import find_licenses
from loanloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    replace_words,
    prose,
    stored,
)

LICENSE_NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def extract_bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def brute_force_matches(text: str, threshold: float) -> list[tuple]:
    delimiters = (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
    references = [(template, extract_bigrams(template.text)) for template in TEMPLATES]
    best_matches = []
    for passage in {
        text,
        *(part for delimiter in delimiters for part in re.split(delimiter, text)),
    }:
        bigrams = extract_bigrams(passage)
        best_matches.append(
            min(
                (
                    -2 * len(bigrams & ref_bigrams) / (len(bigrams) + len(ref_bigrams)),
                    -len(ref_bigrams),
                    template.license,
                )
                for template, ref_bigrams in references
            )
        )
    return [
        (name, -neg_dice)
        for neg_dice, _, name in sorted(best_matches)
        if -neg_dice >= threshold
    ]


def run_license_scan(spark, texts, **options) -> list[list[tuple]]:
    matches = find_licenses("text", **options).alias("matches")
    results = collect_by_id(corpus(spark, texts).select("doc_id", matches))
    return [
        [(match["license"], match["dice"]) for match in results[n]["matches"]]
        for n in range(len(results))
    ]


def test_query_detects_license_notices_in_sample_data(spark, medium_dir):
    results = collect_by_id(queries.document_licenses(spark, medium_dir))
    for doc in stored(medium_dir, "documents"):
        names = sorted(
            {name for notice, name in LICENSE_NOTICES.items() if notice in doc["text"]}
        )
        assert results[doc["doc_id"]]["licenses"] == ",".join(names)
        assert results[doc["doc_id"]]["license"] in (names or [None])
    assert {row["license"] for row in results.values()} == {
        None,
        *LICENSE_NOTICES.values(),
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(0), []
    for seed, template in enumerate(TEMPLATES * 2):
        notice = " ".join(template.text.split()[rng.randint(0, 1) :])
        notice = f"{replace_words(notice, rng.randint(0, 1), seed)} {prose(seed, rng.randint(0, 3))}"
        texts.append(
            f"{prose(seed, 20)}\n\n{textwrap.fill(notice, 80)}\n\n{prose(-seed, 30)}"
        )
    expected = [brute_force_matches(text, threshold) for text in texts]
    assert 40 < sum(map(bool, expected)) < len(texts)
    assert run_license_scan(spark, texts, threshold=threshold) == expected


def test_ignores_line_wrapping_comment_markers_case_and_spelling_variants(spark):
    (mit_grant,) = (
        template.text for template in TEMPLATES if "free of charge" in template.text
    )
    comment = textwrap.indent(textwrap.fill(" ".join(mit_grant.split()), 60), " * ")
    texts = [
        f"/* Copyright 2020 Nobody\n *\n{comment}\n *\n * {prose(1, 99)} */",
        f"{prose(2, 18)} © Nobody. ALL RIGHTS RESERVED! Released under the MIT licence",
        "Released under the Moon License. All rights of way are reserved for cyclists.",
    ]
    both_licenses = [("MIT", 1), ("All-Rights-Reserved", 1)]
    results = run_license_scan(spark, texts)
    assert [results[0][0], *results[1:]] == [("MIT", 1), both_licenses, []]


def test_custom_templates_break_ties_by_license_name(spark):
    templates = [
        LicenseTemplate(name, "own", "keep it to yourself") for name in ("B", "A")
    ]
    results = run_license_scan(
        spark, ["Keep it to yourself, please"], templates=templates
    )
    assert results == [[("A", pytest.approx(6 / 7))]]


def test_edge_cases_and_empty_input_have_no_matches(odd_docs, no_docs):
    assert odd_docs.select(find_licenses("text")).collect() == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert no_docs.select(find_licenses("text")).collect() == []
