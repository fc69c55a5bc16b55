"""Built-in lexicon scorer, which sums the weights of the words in a text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once
from chatterlake.functions.text import extract_words
from chatterlake.operators.word_list import MAX_INLINE_WORDS, WordList
from chatterlake.scoring.scores import Scorer
from chatterlake.sources.inputs import read_input

# The sum of weights s is normalized to s / sqrt(s * s + 15), as in VADER (Hutto and Gilbert, 2014).
NORMALIZATION = 15.0


def make_lexicon_scorer(
    lexicon: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> Scorer:
    """Create a scorer from a table of lowercase `term` and `weight`. Texts with no matching terms score 0."""
    weights = WordList(
        lexicon.selectExpr("term AS word", "weight AS value"), max_inline
    )

    def score(comments: DataFrame) -> DataFrame:
        words = extract_words("comment_text")
        prepared_comments, lookup_weight = weights.attach(
            comments, "comment_key", words
        )
        normalized_sum = F.aggregate(
            words,
            F.lit(0.0),
            lambda total, word: total + F.coalesce(lookup_weight(word), F.lit(0.0)),
            lambda total: total / F.sqrt(total * total + NORMALIZATION),
        )
        return prepared_comments.select(
            *comments.columns, evaluate_once(normalized_sum).alias("sentiment_score")
        )

    return score


def read_lexicon_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return make_lexicon_scorer(read_input(spark, data_dir, "sentiment_lexicon"))
