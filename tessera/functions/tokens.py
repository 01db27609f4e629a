"""The tokenizers. Each one keeps its own rule; they disagree on purpose.

Spark regular expressions are Java's, where ``\\w`` is the ASCII class ``[A-Za-z0-9_]``, so
accented letters separate words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the plain word count: space, tab, line feed, carriage return, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Separators of the clean word count: space, tab, line feed, double quote, comma, parentheses, asterisk.
CLEAN_SEPARATORS = r'[ \t\n",()*]+'
CLEAN_WORD = r"\A[A-Za-z0-9_]+\z"
WORD_RUN = r"[A-Za-z0-9_]+"
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of characters other than white space; case and punctuation are kept."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def clean_tokens(text: Column) -> Column:
    """Pieces between separator runs that are made only of ASCII word characters.

    A piece holding anything else (``end.``, ``café``, ``it's``) is dropped, not trimmed.
    """
    return F.filter(F.split(text, CLEAN_SEPARATORS, -1), lambda t: t.rlike(CLEAN_WORD))


def split_word_tokens(text: Column) -> Column:
    """Lower-case, then split at runs of non-word characters.

    A leading empty piece is kept and trailing ones are dropped, so an empty text is one empty
    word and a text of separators only has no word.
    """
    low = F.lower(text)
    body = F.regexp_replace(low, NON_WORD_RUN + r"\z", "")
    return (F.when(low == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, NON_WORD_RUN, -1)))


def lower_word_runs(text: Column) -> Column:
    """The runs of ASCII word characters in the lower-cased text; never empty words."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def letter_runs(text: Column) -> Column:
    """The runs of letters, combining marks and decimal digits of any script in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
