"""Comment tokenization and word frequency reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once, unpivot_columns
from chatterlake.functions.sentiment import LABEL_COUNT_COLUMNS, count_labels
from chatterlake.functions.text import extract_plain_words
from chatterlake.operators.ranking import top_per_key
from chatterlake.operators.word_list import MAX_INLINE_WORDS, WordList
from chatterlake.vocabulary import SENTIMENT_LABELS

WORD_CLOUD_SIZE = 100


def with_clean_words(
    comments: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Tokenize each comment into `words`, removing stop words and preserving order and duplicates."""
    words = extract_plain_words("comment_text")
    stop_list = WordList(stop_words.select("word", F.lit(1).alias("value")), max_inline)
    comments_with_lookup, lookup_stop_word = stop_list.attach(
        comments, "comment_key", words
    )
    clean_words = F.filter(words, lambda word: lookup_stop_word(word).isNull())
    return comments_with_lookup.select(
        *comments.columns, evaluate_once(clean_words).alias("words")
    )


def word_counts(tokenized_comments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word in `words`, overall and by sentiment label."""
    return (
        tokenized_comments.select(
            *by, "sentiment_label", F.explode("words").alias("word")
        )
        .groupBy(*by, "word")
        .agg(F.count("*").alias("total_count"), *count_labels())
    )


def build_word_cloud(
    counts: DataFrame, by: Sequence[str] = (), n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the `n` most frequent words overall and per sentiment label, flagging the top ten."""
    count_cols = {
        "all": "total_count",
        **dict(zip(SENTIMENT_LABELS, LABEL_COUNT_COLUMNS)),
    }
    nonzero_counts = counts.select(
        *by, "word", unpivot_columns(count_cols, "sentiment_filter", "occurrences")
    ).filter("occurrences > 0")
    return top_per_key(
        nonzero_counts,
        [*by, "sentiment_filter"],
        [F.desc("occurrences"), "word"],
        n,
        "word_rank",
    ).select(
        *by,
        "sentiment_filter",
        "word_rank",
        "word",
        "occurrences",
        (F.col("word_rank") <= 10).alias("in_top_ten")
    )
