"""Finding licences by the Dice coefficient of word bigrams, in built-in functions only.

A licence is usually a small part of a document, so every paragraph, line and sentence is compared,
and the whole text too. Two bounds keep that cheap and lose no match. A passage must have one of a
few cue words, since too many of a template's bigrams contain one. And it is compared only with the
templates of about its own size. All work is done within each row, without a shuffle.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column
from loanloom.llm.license_templates import TEMPLATES, LicenseTemplate

THRESHOLD = 0.8

_WORD_DELIMITER = r"[^\p{L}\p{N}]+"
# What lies between paragraphs, between lines, and between sentences within or across lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
_FLOAT_TOLERANCE = 1e-9
_MATCHES_SCHEMA = (
    "array<struct<license: string, family: string, dice: double, passage: string>>"
)


def find_licenses(
    text: ColumnOrName,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> Column:
    """An array of a text's passages that match a template, each with its best one.

    A match has `license`, `family`, `dice` and `passage`. Words are runs of letters and digits in
    lower case, with "licence" spelt "license". Dice is twice the shared distinct bigrams over the
    sum of both sides' own, and must reach `threshold`. Matches are sorted by falling Dice. Ties go
    to the longer template, and then to the first licence by name. Null and empty texts have none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    known = [
        (template, grams)
        for template in templates
        if (grams := _template_bigrams(template))
    ]
    # Both sides' sizes, and what they share, are at least this share of either size.
    least_share = threshold / (2 - threshold) - _FLOAT_TOLERANCE
    cues = _select_prefilter_words([grams for _, grams in known], least_share)

    def has_cue(passage: Column) -> Column:
        return F.exists(_tokenize(passage), lambda word: word.isin(cues))

    def best_match(passage: Column) -> Column:
        return _bind_once(
            _distinct_bigrams(passage), lambda own: F.array_min(matches(passage, own))
        )

    def matches(passage: Column, own: Column) -> Column:
        def fits(template: Column) -> Column:
            sizes = F.size(own), F.size(template["bigrams"])
            return F.least(*sizes) >= least_share * F.greatest(*sizes)

        def compared(template: Column) -> Column:
            theirs = template["bigrams"]
            dice = (
                2
                * F.size(F.array_intersect(own, theirs))
                / (F.size(own) + F.size(theirs))
            )
            return F.struct(
                (-dice).alias("less_dice"),
                (-F.size(theirs)).alias("less_size"),
                template["license"].alias("license"),
                template["family"].alias("family"),
                passage.alias("passage"),
            )

        return F.transform(F.filter(_templates_literal(known), fits), compared)

    def shown(match: Column) -> Column:
        return F.struct(
            match["license"], match["family"], -match["less_dice"], match["passage"]
        )

    text = column(text).cast("string")
    passages = F.concat(
        F.array(text), *(F.split(text, between) for between in _PASSAGE_DELIMITERS)
    )
    best = F.transform(F.filter(F.array_distinct(passages), has_cue), best_match)
    good = F.filter(
        best, lambda match: -match["less_dice"] >= threshold - _FLOAT_TOLERANCE
    )
    found = F.transform(F.sort_array(good), shown).cast(_MATCHES_SCHEMA)
    return F.when(has_cue(text), found).otherwise(F.array().cast(_MATCHES_SCHEMA))


def _tokenize(text: Column) -> Column:
    """The normalised words of a text, with an empty one at an end that is no word."""
    return F.split(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), _WORD_DELIMITER
    )


def _distinct_bigrams(text: Column) -> Column:
    def pairs(words: Column) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(
            firsts, lambda word, at: F.concat_ws(" ", word, words[at + 1])
        )

    return F.array_distinct(_bind_once(F.array_remove(_tokenize(text), ""), pairs))


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, computing the value once, however often loops inside `use` refer to it."""
    return F.transform(F.array(value), use)[0]


def _template_bigrams(template: LicenseTemplate) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", template.text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def _select_prefilter_words(
    templates: list[set[tuple[str, str]]], least_share: float
) -> list[str]:
    """Words without which no passage has `least_share` of any template's bigrams.

    Long words are taken first, as they are rare in other text.
    """
    cues = set()
    for bigrams in templates:
        words = sorted(
            {word for pair in bigrams for word in pair}, key=lambda w: (len(w), w)
        )
        while sum(cues.isdisjoint(pair) for pair in bigrams) >= least_share * len(
            bigrams
        ):
            cues.add(words.pop())
    return sorted(cues)


def _templates_literal(
    known: list[tuple[LicenseTemplate, set[tuple[str, str]]]],
) -> Column:
    """The templates as an array, which the optimizer folds into one constant."""

    def entry(template: LicenseTemplate, bigrams: set[tuple[str, str]]) -> Column:
        listed = F.lit(",".join(sorted(map(" ".join, bigrams))))
        return F.struct(
            F.lit(template.license), F.lit(template.family), F.split(listed, ",")
        )

    entries = F.array(*(entry(*one) for one in known))
    return entries.cast(
        "array<struct<license: string, family: string, bigrams: array<string>>>"
    )
