"""Test the secret scan and its conditional random field (CRF). All credentials here are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.chain_field import OUTSIDE, LinearChainCRF
from loanloom.sources.tables import read_table
from tests.llm.corpora import prose, stored

RULES = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in RULES
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(np.zeros((3, 1)), rng.normal(size=(3, 3)))
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(size=(3, offsets[-1])) * 2
    scores[OUTSIDE] += rng.choice([0, 0, 12], offsets[-1])
    tags, (marginals, transition_counts) = crf.decode(
        scores, offsets
    ), crf.expectations(scores, offsets)

    expected_counts = np.zeros((3, 3))
    for tokens in filter(None, map(range, offsets, offsets[1:])):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        padded = np.pad(paths, ((0, 0), (1, 1)), constant_values=OUTSIDE)
        tag_pairs = padded[:, :-1], padded[:, 1:]
        probs = np.exp(
            scores[paths, tokens].sum(axis=1) + crf.transitions[tag_pairs].sum(axis=1)
        )
        probs /= probs.sum()
        assert tags[tokens].tolist() == paths[probs.argmax()].tolist()
        for tag in range(3):
            assert marginals[tag, tokens] == pytest.approx(probs @ (paths == tag))
        np.add.at(expected_counts, tag_pairs, probs[:, None])
    assert transition_counts == pytest.approx(expected_counts)
