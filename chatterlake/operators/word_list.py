"""Per-row word lookups against a word list, such as a lexicon or a list of stop words."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chatterlake.operators.joins import skew_join, shuffle_join

MAX_INLINE_WORDS = 20_000


class WordList:
    """A lookup table that maps each `word` to a single numeric `value`.

    Lists of up to `max_inline` rows are inlined in the query plan as a hash table, which avoids exploding or
    shuffling the text and also works on streams. Longer lists fall back to a join.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self._entries = entries.select("word", F.col("value").cast("double")).dropna()
        rows = self._entries.withColumn("hash", F.hash("word")).take(max_inline + 1)
        self._buckets = _build_hash_buckets(rows) if len(rows) <= max_inline else None

    def attach(
        self, df: DataFrame, key_col: str, words: Column
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Prepare `df` for lookups on the array column `words`. `key_col` should uniquely identify each row.

        Returns the DataFrame, possibly with a helper column, and a function mapping a word to its value or null.
        """
        if self._buckets is not None:
            return df, self._inline_value
        exploded_words = df.select(
            key_col, F.explode(F.array_distinct(words)).alias("word")
        )
        matched_values = (
            skew_join(exploded_words, self._entries.distinct(), "word")
            .groupBy(key_col)
            .agg(
                F.map_from_entries(F.collect_set(F.struct("word", "value"))).alias(
                    "_values"
                )
            )
        )
        return shuffle_join(
            df, matched_values, key_col, "left"
        ), lambda word: F.try_element_at("_values", word)

    def _inline_value(self, word: Column) -> Column:
        # Spark map lookups are linear scans, so store the list as an array of small maps indexed by hash.
        buckets = F.from_json(
            F.lit(json.dumps(self._buckets)), "array<map<string,double>>"
        )
        return F.try_element_at(
            F.get(buckets, F.pmod(F.hash(word), F.lit(len(self._buckets)))), word
        )


def _build_hash_buckets(rows: list[Row]) -> list[dict[str, float]]:
    buckets: list[dict[str, float]] = [{} for _ in range(len(rows) // 4 + 1)]
    for word, value, word_hash in rows:
        buckets[word_hash % len(buckets)][word] = value
    return buckets
