"""Keyword search over event names."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.text import all_of, any_of


@dataclass(frozen=True)
class WordSearch:
    """Case-insensitive, whole-word search with all-of, any-of and none-of terms."""

    all_words: tuple[str, ...] = ()
    any_words: tuple[str, ...] = ()
    no_words: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for word in (*self.all_words, *self.any_words, *self.no_words):
            if not re.fullmatch(r"[^\W_]+", word):
                raise ValueError(f"{word!r} is not one word of letters and digits")

    def matches(self, normalized_text: Column) -> Column:
        """Build the match predicate for lowercase text with a space on both sides of each word."""

        def has_word(word: str) -> Column:
            return normalized_text.contains(f" {word.lower()} ")

        has_any = (
            any_of(map(has_word, self.any_words)) if self.any_words else F.lit(True)
        )
        return (
            all_of(map(has_word, self.all_words))
            & has_any
            & ~any_of(map(has_word, self.no_words))
        )


def search_event_names(
    events: DataFrame, searches: Mapping[str, WordSearch]
) -> DataFrame:
    """Return one row per search and matching event, using a single scan and no shuffle."""
    padded = F.concat(F.lit(" "), F.coalesce("event_name", F.lit("")), F.lit(" "))
    normalized_text = F.lower(F.regexp_replace(padded, r"[^\p{L}\p{Nd}]+", " "))
    hits = (
        F.when(search.matches(F.col("_words")), name)
        for name, search in searches.items()
    )
    return (
        events.withColumn("_words", normalized_text)
        .select(F.explode(F.array(*hits)).alias("search_name"), *events.columns)
        .where(F.col("search_name").isNotNull())
    )
