"""Review text functions: tokens, stop words and keyword flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
The tokenizer lower-cases the text and splits it at every single whitespace
character (space, tab, line feed, vertical tab, form feed, carriage return), so
punctuation stays glued to its word: ``good.`` is not ``good``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character as the tokenizer sees it (Java's \s).
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# The keyword of the positive-review rule.
POSITIVE_WORD = "good"

# Thirteen-word positive lexicon, in the order it was written.
POSITIVE_LEXICON = (
    "good", "nice", "enjoyable", "funny", "interesting", "surprising", "hilarious",
    "romantic", "fast-moving", "pleasant", "fascinating", "charming", "best",
)

# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# in Spark's order; the oracle SQL needs them as text, and a test checks them against Spark.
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


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each whitespace character.

    Trailing whitespace is removed first, so leading and inner runs give empty
    tokens but trailing ones do not; all-whitespace text gives an empty array,
    empty text ``[""]`` and NULL gives NULL.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, WHITESPACE + "+\\z", "")
    return (
        F.when(lowered.isNull(), F.lit(None))
        .when((F.length(lowered) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE))
    )


def remove_stop_words(tokens: Column | str, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, comparing case-insensitively; order, repeats and empty tokens stay."""
    # isin with more than a handful of values becomes a hash-set lookup
    stop = [w.lower() for w in words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def keyword_flag(text: Column | str, word: str = POSITIVE_WORD) -> Column:
    """1 when some whitespace-separated piece of the lower-cased text equals ``word``.

    Evaluated as one regular-expression match instead of building the token
    array; NULL text gives NULL. Equivalent to ``array_contains(tokenize(text), word)``.
    """
    # \\A and \\z anchor at the very ends; Java's '$' would also match before a final
    # Unicode line separator, which the tokenizer does not split on.
    pattern = "(\\A|" + WHITESPACE + ")" + _regex_quote(word.lower()) + "(" + WHITESPACE + "|\\z)"
    return F.lower(_col(text)).rlike(pattern).cast("int")


def lexicon_flag(tokens: Column | str, words: Iterable[str] = POSITIVE_LEXICON) -> Column:
    """1 when any token equals a lexicon word (case already folded by ``tokenize``)."""
    lexicon = [w.lower() for w in words]
    toks = _col(tokens)
    return F.when(toks.isNull(), F.lit(None)).otherwise(
        F.exists(toks, lambda t: t.isin(lexicon)).cast("int")
    )


def _regex_quote(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
