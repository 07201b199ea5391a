"""Quality rules on whole texts and on lines that a host repeats, in built-in functions only.

Menus, notices and licence lines stand in many documents of one host. Lines are
compared by a hash of their normalised form: case folded, white space as single
blanks, digits as zeros. A line counts once for each document of its host, and
documents made of the same lines count as one, so that copies of a text do not turn
it into boilerplate. Lines in more than a share of the host's documents are removed.
A document that loses more than half of its words, or keeps fewer than it needs, is
depleted and rejected.

Before that, a text must have enough words and must not repeat itself: too many of
its words lying in eight-word windows that the same text holds twice rejects it.

A null text is an empty one: it has no words and is rejected. A null host is a host
of its own. Repeated rows each get their result; an empty table gives no rows.
Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8  # words


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of eight that occurs at least twice, its first place included."""

    def covered(windows: Column) -> Column:
        """Equal windows are neighbours once sorted; each repeated one covers words up to the next one's start."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(ordered: Column) -> Column:
            def twice(w: Column, i: Column) -> Column:
                return w.h.eqNullSafe(F.get(ordered, i - 1).h) | w.h.eqNullSafe(F.get(ordered, i + 1).h)

            return F.sort_array(F.transform(F.filter(ordered, twice), lambda w: w["at"]))

        def length(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return bound(bound(placed, repeated), length)

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        some = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(F.size(hashes) >= WINDOW, some).otherwise(0)

    return bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_measures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text, as longs."""

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                        bound(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        repeated_words(words).cast("long").alias("n_repeat_words"))

    return bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measures)


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def line_hash(line: Column) -> Column:
    """A hash that lines share if they differ only in case, white space or digits."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACE, " "), "[0-9]", "0")))


def frequent_lines(docs: DataFrame, share: float, least: int) -> DataFrame:
    """``host, frequent``: hashes of the lines in more than ``share`` of the host's documents and more than ``least``.

    ``docs`` has ``host, text``. A host's list stays short: it has at most
    1/``share`` times as many entries as its documents have lines on average.
    """
    hashes = F.transform(lines_of(F.col("text")), line_hash)
    distinct = docs.select("host", F.sort_array(F.array_distinct(hashes)).alias("lines")).distinct()
    sizes = distinct.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("documents"))
    counts = distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    above = counts.filter(F.col("n") > least).join(sizes, F.col("host").eqNullSafe(F.col("_host"))).filter(F.col("n") > share * F.col("documents"))
    return above.groupBy("host").agg(F.collect_list("line").alias("frequent"))


def apply_rules(docs: DataFrame, host: str = "source", share: float = 0.01, least: int = 10, least_words: int = 20,
                most_repeated: float = 0.3, least_left: float = 0.5) -> DataFrame:
    """Measures, verdict and cleaned text of each of ``docs`` (``doc_id, text`` and the column ``host``).

    Returns ``doc_id``, the columns of ``text_measures``, ``base_failed``, ``kept``,
    ``n_left`` (words outside removed lines) and ``clean_text`` (the text without them).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(host).cast("string").alias("host"))
    frequent = frequent_lines(docs, share, least).withColumnRenamed("host", "_host")
    flagged = docs.join(frequent, F.col("host").eqNullSafe(F.col("_host")), "left")
    removed = F.coalesce("frequent", F.array().cast("array<bigint>"))
    is_frequent = lambda line: F.array_contains(removed, line_hash(line))
    lost = F.aggregate(F.filter(lines_of(F.col("text")), is_frequent), F.lit(0).cast("long"),
                       lambda total, line: total + F.regexp_count(line, F.lit(WORD)))
    clean = F.array_join(F.filter(F.split("text", "\n", -1), lambda line: ~(line.rlike(WORD) & is_frequent(line))), "\n")
    measured = flagged.select("doc_id", F.inline(F.array(text_measures(F.col("text")))), F.when(F.size(removed) > 0, lost).otherwise(0).alias("lost"),
                              clean.alias("clean_text"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > round(100 * most_repeated) * F.col("n_words"))
    left = F.col("n_words") - F.col("lost")
    enough = (left >= least_words) & (left >= least_left * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & enough).alias("kept"), left.alias("n_left"), "clean_text")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of a dataset folder, each source being a host."""
    return apply_rules(spark.read.parquet(table_path(root, "documents"))).drop("clean_text")
