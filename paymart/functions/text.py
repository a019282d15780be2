"""Normalization of free-text labels."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"(\^?)([\w ]+)")


def normalize_text(text: Column) -> Column:
    """Uppercase the text and trim U+0020 spaces. Tabs, non-breaking spaces and accents are preserved."""
    return F.upper(F.trim(text))


def plain_letters(label: Column) -> Column:
    """Strip precomposed and combining accents from an uppercase Portuguese label, and collapse its whitespace."""
    unaccented = F.translate(
        F.regexp_replace(label, r"\p{M}", ""), "ÁÀÂÃÉÊÍÓÔÕÚÜÇ", "AAAAEEIOOOUUC"
    )
    return F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " "))


def relabel(
    text: Column, aliases_by_label: Mapping[str, Sequence[str]], otherwise: Column
) -> Column:
    """Return the first label with an alias equal to the text, falling back to `otherwise`."""
    return case_when(
        [(text.isin(*aliases), label) for label, aliases in aliases_by_label.items()],
        otherwise,
    )


def classify_by_regex(
    text: Column, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """Return the label of the first matching (pattern, label) rule, or `default` for unmatched or null text."""
    return case_when(
        [(matches(text, pattern), label) for pattern, label in rules], F.lit(default)
    )


def matches(text: Column, pattern: str) -> Column:
    """Run a case-sensitive regex search. Literal patterns use a much cheaper byte comparison."""
    literal_match = _PLAIN_TEXT.fullmatch(pattern)
    if literal_match is None:
        return text.rlike(pattern)
    anchored, literal = literal_match.groups()
    return text.startswith(literal) if anchored else text.contains(literal)


def case_when(cases: Sequence[tuple[Column, object]], otherwise: Column) -> Column:
    """Build a single CASE expression from (condition, value) pairs."""
    if not cases:
        return otherwise
    expression = F.when(*cases[0])
    for condition, value in cases[1:]:
        expression = expression.when(condition, value)
    return expression.otherwise(otherwise)
