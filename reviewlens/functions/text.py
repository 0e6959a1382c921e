"""Review text cleaning and tokenisation as Spark column expressions.

The cleaning rule has four steps, applied in this order:

1. ``strip_tags``: within each line (lines end at LF or CR), delete from the
   first ``<`` to the last ``/>`` after it.  The match is greedy, so text
   between two tags on one line is lost; ``<i>x</i>`` has no ``/>`` and stays.
2. ``keep_letters``: delete everything except ASCII letters and the space.
   Characters are deleted, not replaced, so ``well-made`` becomes ``wellmade``
   and a newline between two words glues them.
3. ``collapse_spaces``: shrink each run of spaces to one space, without trimming.
4. ``lowercase_text``.

Everything is a built-in expression, so it stays inside whole-stage code
generation.  ``clean_text_sql`` renders the same rule as SQL text for a
``SQLTransformer``, so a saved pipeline scores raw text with the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greedy tag span inside one line; [^\n\r] keeps the match from crossing lines.
TAG_PATTERN = r"<[^\n\r]*/>"
# Anything but ASCII letters and the space character. Java matches these ranges many
# times faster than the same class written as [^A-Za-z ].
NON_LETTER_PATTERN = r"[\x00-\x1F!-@\[-`{-\x{10FFFF}]+"
# Two or more spaces (U+0020 only).
SPACE_RUN_PATTERN = r" {2,}"

# Spark MLlib's default English stop-word list (StopWordsRemover,
# loadDefaultStopWords("english")), 181 words in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: str | Column, pattern: str = TAG_PATTERN, replacement: str = "") -> Column:
    """Greedy tag removal within each line.

    ``pattern=r"<[^>]*>"`` with ``replacement=" "`` is the gentler choice
    that keeps text between tags; the default is the greedy rule above.
    """
    return F.regexp_replace(_col(c), pattern, replacement)


def keep_letters(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), NON_LETTER_PATTERN, "")


def collapse_spaces(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), SPACE_RUN_PATTERN, " ")


def lowercase_text(c: str | Column) -> Column:
    return F.lower(_col(c))


def clean_text(c: str | Column, tag_pattern: str = TAG_PATTERN, tag_replacement: str = "") -> Column:
    """All four cleaning steps in order; null stays null."""
    return lowercase_text(collapse_spaces(keep_letters(strip_tags(c, tag_pattern, tag_replacement))))


def _sql_raw(s: str) -> str:
    if "'" in s:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + s + "'"


def clean_text_sql(column: str = "review", tag_pattern: str = TAG_PATTERN, tag_replacement: str = "") -> str:
    """The cleaning rule as a Spark SQL expression over ``column``."""
    e = f"regexp_replace(`{column}`, {_sql_raw(tag_pattern)}, {_sql_raw(tag_replacement)})"
    e = f"regexp_replace({e}, {_sql_raw(NON_LETTER_PATTERN)}, '')"
    e = f"regexp_replace({e}, {_sql_raw(SPACE_RUN_PATTERN)}, ' ')"
    return f"lower({e})"


def tokenize(c: str | Column) -> Column:
    """Split clean text at spaces and drop empty pieces; order and repeats kept."""
    return F.filter(F.split(_col(c), " "), lambda w: w != F.lit(""))


def remove_stop_words(c: str | Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, ignoring case; order and repeats of the rest are kept."""
    lowered = [w.lower() for w in stop_words]
    return F.filter(_col(c), lambda w: ~F.lower(w).isin(lowered))


def filtered_words(c: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Raw text to its stop-word-free word list (clean, split, filter)."""
    return remove_stop_words(tokenize(clean_text(c)), stop_words)


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))
