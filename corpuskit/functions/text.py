"""Text cleaning and tokenizing as Column expressions.

Two tokenizers coexist on purpose:

* *word tokens* (``word_tokens``) are the maximal runs of Unicode letters and
  apostrophes of the lower-cased raw text.  Sentiment scoring and language detection
  use them, because both must see accented letters and contractions such as "don't".
* *cleaned words* (``clean_text`` then ``tokenize``) keep ASCII letters only and drop
  every other character without leaving a gap, so "don't" becomes "dont" and a link
  becomes one word.  The hashed term features and the topic models use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's \s sees it: space, tab, LF, VT, FF, CR.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
# Characters with the Unicode White_Space property.  Zero-width characters
# (U+200B, U+2060, U+FEFF) are not white space.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WORD_TOKEN = "[\\p{L}']+"
# '#' or '@' must not follow a letter, digit or underscore.
_NOT_AFTER_WORD = "(?<![\\p{L}\\p{Nd}_])"
HASHTAG = _NOT_AFTER_WORD + "#([\\p{L}\\p{Nd}_]+)"
MENTION = _NOT_AFTER_WORD + "@([A-Za-z0-9_]{1,15})(?![A-Za-z0-9_])"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_whitespace(col: Column | str) -> Column:
    """Trim Unicode white space and collapse each inner run of it to one space."""
    collapsed = F.regexp_replace(_c(col), UNICODE_SPACE + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def is_blank(col: Column | str) -> Column:
    """True for '' or text made only of Unicode white space; null for null."""
    return _c(col).rlike("^" + UNICODE_SPACE + "*$")


def strip_non_letters(col: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter nor ASCII white space."""
    return F.regexp_replace(_c(col), "[^a-zA-Z \\t\\n\\x0B\\f\\r]", "")


def collapse_whitespace(col: Column | str) -> Column:
    """Turn each run of ASCII white space into one space, without trimming."""
    return F.regexp_replace(_c(col), ASCII_SPACE + "+", " ")


def clean_text(col: Column | str) -> Column:
    """Letters-only, single-spaced, lower-case text: strip, collapse, lower-case."""
    return F.lower(collapse_whitespace(strip_non_letters(col)))


def tokenize(cleaned: Column | str, keep_empty: bool = False) -> Column:
    """Split cleaned text at spaces.

    Empty pieces, which a leading, trailing or doubled space would give, are dropped
    unless ``keep_empty`` is set.  Null stays null.
    """
    parts = F.split(_c(cleaned), " ")
    if keep_empty:
        return parts
    return F.filter(parts, lambda w: w != "")


def remove_stop_words(words: Column | str, stop_words: list[str]) -> Column:
    """Drop the words on ``stop_words``, ignoring case; order and repeats are kept.

    ``isin`` over a literal list is planned as a hash-set lookup, so the cost per word
    does not grow with the list.
    """
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(_c(words), lambda w: ~F.lower(w).isin(lowered))


def word_tokens(col: Column | str) -> Column:
    """Maximal runs of Unicode letters and apostrophes of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(WORD_TOKEN), 0)


def simple_tokens(cleaned: Column | str, min_len: int = 2, max_len: int = 15) -> Column:
    """Runs of a-z of ``min_len`` to ``max_len`` letters; other runs are dropped, not cut."""
    runs = F.regexp_extract_all(_c(cleaned), F.lit("[a-z]+"), 0)
    return F.filter(runs, lambda w: (F.length(w) >= min_len) & (F.length(w) <= max_len))


def code_points(col: Column | str) -> Column:
    """Text length in Unicode code points, 0 for null."""
    return F.coalesce(F.length(_c(col)), F.lit(0))


def hashtags(col: Column | str) -> Column:
    """Lower-cased hashtags (without '#') that hold at least one letter, in order."""
    runs = F.regexp_extract_all(_c(col), F.lit(HASHTAG), 1)
    return F.transform(F.filter(runs, lambda h: h.rlike("\\p{L}")), lambda h: F.lower(h))


def mentions(col: Column | str) -> Column:
    """Lower-cased account handles mentioned with '@', in order."""
    return F.transform(F.regexp_extract_all(_c(col), F.lit(MENTION), 1), lambda h: F.lower(h))


def is_repost(col: Column | str) -> Column:
    """True when the text starts with exactly 'RT @'; false for null."""
    return F.coalesce(F.startswith(_c(col), F.lit("RT @")), F.lit(False))
