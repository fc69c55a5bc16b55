"""Tokenization and hashtag and mention extraction for captions and comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are Unicode letters, numbers and the underscore; combining marks are excluded.
# Listing a-z first avoids the Unicode lookup for most characters.
_WORD_CHARS = r"a-z\p{L}\p{N}_"
_LINK = r"(?:https?://|www\.)\P{IsWhite_Space}+"
_MENTION_OR_HASHTAG = rf"[@#][{_WORD_CHARS}]+"
# Enclosed letters and pictographs. The range also covers Chinese, Japanese and Korean script.
_SYMBOLS = r"[\x{24C2}-\x{1F251}]"
_HANDLE = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_.]*[A-Za-z0-9_])"

MIN_WORD_LENGTH = 3


def has_text(text: Column | str) -> Column:
    """Check whether the text contains anything other than ASCII spaces; false for null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def extract_words(text: Column | str) -> Column:
    """Tokenize the text into lowercase sequences of word characters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARS}]+"), 0)


def strip_links(text: Column | str) -> Column:
    # Few rows contain a link, and a substring check is much faster than the regex.
    may_have_link = F.contains(text, F.lit("://")) | F.contains(text, F.lit("www."))
    return F.coalesce(F.when(may_have_link, F.regexp_replace(text, _LINK, " ")), text)


def extract_plain_words(text: Column | str) -> Column:
    """Extract lowercase words, excluding links, mentions, hashtags, symbols and words below `MIN_WORD_LENGTH`."""
    noise_pattern = f"{_MENTION_OR_HASHTAG}|{_SYMBOLS}|[^ {_WORD_CHARS}]"
    words = F.split(
        F.lower(F.regexp_replace(strip_links(text), noise_pattern, " ")), " "
    )
    return F.filter(words, lambda word: F.length(word) >= MIN_WORD_LENGTH)


def extract_words_and_emoji(text: Column | str) -> Column:
    """Extract lowercase words and individual emoji, excluding links and mentions.

    Runs of three or more identical letters are collapsed to one.
    """
    cleaned = F.lower(F.regexp_replace(text, f"{_LINK}|{_HANDLE}", " "))
    normalized = F.regexp_replace(cleaned, r"(\p{L})\1{2,}+", "$1")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+|\p{So}"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags without the `#`, ignoring URL fragments."""
    return _extract_distinct_matches(strip_links(text), f"#([{_WORD_CHARS}]+)")


def extract_mentioned_handles(text: Column | str) -> Column:
    """Extract distinct lowercase handles without the `@` or trailing dots, ignoring email addresses."""
    return _extract_distinct_matches(text, _HANDLE)


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.array_distinct(F.transform(matches, lambda match: F.lower(match)))
