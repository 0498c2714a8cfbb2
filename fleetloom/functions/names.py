"""Normalize free-text company names and manually entered identifiers."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, all_of, any_of, as_column


@dataclass(frozen=True)
class AliasRule:
    """Map normalized text to the canonical ``name`` if it contains any of ``words`` (or all, with ``needs_all``)."""

    name: str
    words: tuple[str, ...]
    needs_all: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.words, str) or not self.words:
            raise TypeError(f"The rule for {self.name} needs a list of words")

    def matches(self, normalized: Column) -> Column:
        """Return whether the rule matches by substring, including inside longer words."""
        return self._holds(normalized.contains)

    def matches_whole_words(self, normalized: Column) -> Column:
        """Return whether the rule matches on whole words only."""
        padded = F.concat(F.lit(" "), normalized, F.lit(" "))
        return self._holds(lambda word: padded.contains(f" {word} "))

    def _holds(self, has_word: Callable[[str], Column]) -> Column:
        return (all_of if self.needs_all else any_of)(map(has_word, self.words))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and join its ASCII alphanumeric tokens with single spaces. Return null if there are none."""
    return _null_if_empty(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")))


def drop_noise_words(normalized: ColumnOrName, noise_words: Collection[str]) -> Column:
    """Remove whole-word matches of ``noise_words``, preserving order and duplicates. Return null if nothing remains."""
    if not noise_words:
        return as_column(normalized)
    noise_pattern = "|".join(map(re.escape, noise_words))
    return _null_if_empty(
        F.trim(F.regexp_replace(normalized, f"(?:^| )(?:{noise_pattern})(?= |$)", ""))
    )


def match_aliases(normalized: ColumnOrName, rules: Sequence[AliasRule]) -> Column:
    """Return the canonical name from the first matching rule, falling back to the first word.

    Every rule references ``normalized``, so pass a precomputed column rather than an expensive expression.
    """
    normalized = as_column(normalized)
    candidates = [F.when(rule.matches(normalized), rule.name) for rule in rules]
    return F.coalesce(*candidates, F.substring_index(normalized, " ", 1))


def normalize_identifier(text: ColumnOrName, min_length: int = 6) -> Column:
    """Normalize a license plate or serial number to uppercase ASCII alphanumerics.

    Returns null if fewer than ``min_length`` characters remain, which excludes placeholders such as "NA".
    """
    meets_min_length = as_column(text).rlike(
        rf"\A(?:[^A-Za-z0-9]*+[A-Za-z0-9]){{{min_length}}}"
    )
    return F.when(
        meets_min_length, F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
