"""Movie-review operators: sentiment flags, tokens, cuts, conflicts and word counts.

A review row is positive when its lower-cased text, split at single whitespace
characters, holds the exact token ``good`` (so ``not good`` counts and
``good.`` does not). Everything here is a projection, a filter or an
aggregation on built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.ids import review_customer_id
from shopscope.functions.text import (
    ENGLISH_STOP_WORDS,
    POSITIVE_LEXICON,
    POSITIVE_WORD,
    keyword_flag,
    lexicon_flag,
    remove_stop_words,
    tokenize,
)
from shopscope.operators.ranking import top_k_per_group


def classify_reviews(reviews: DataFrame, word: str = POSITIVE_WORD) -> DataFrame:
    """``cid, id_review, positive_review`` for every review row, repeats kept."""
    return reviews.select("cid", "id_review", keyword_flag("review_str", word).alias("positive_review"))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Tokens of each review and the same tokens without English stop words."""
    tokens = tokenize("review_str")
    return reviews.select("cid", "id_review", tokens.alias("tokens")).withColumn(
        "words", remove_stop_words("tokens")
    )


def lexicon_flag_reviews(reviews: DataFrame, words: Iterable[str] = POSITIVE_LEXICON) -> DataFrame:
    """1 when a review holds any lexicon word as a whole token."""
    return reviews.select("cid", "id_review", lexicon_flag(tokenize("review_str"), words).alias("positive_review"))


def limit_reviews(reviews: DataFrame, n: int = 1000) -> DataFrame:
    """A repeatable cut: the first ``n`` rows by numeric review id, then cid and text.

    Ids made only of digits sort as numbers before all other ids, which sort as
    text. Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by
    a merge, so only ``n`` rows per partition ever move.
    """
    rid = F.col("id_review")
    numeric = rid.rlike("^[0-9]+$")
    keys = [
        F.when(numeric, 0).otherwise(1).asc(),
        # digits without leading zeros: shorter is smaller, equal length compares as text
        F.when(numeric, F.length(F.regexp_replace(rid, "^0+", ""))).asc_nulls_first(),
        F.when(numeric, F.regexp_replace(rid, "^0+", "")).otherwise(rid).asc_nulls_first(),
        F.col("cid").asc_nulls_first(),
        F.col("review_str").asc_nulls_first(),
        rid.asc_nulls_first(),
    ]
    top = reviews.select("cid", "id_review", "review_str").orderBy(*keys).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
        "cid", "id_review", "review_str",
    )


def review_id_conflicts(reviews: DataFrame) -> DataFrame:
    """Review ids on more than one row: exact copies versus differing versions."""
    agg = reviews.groupBy("id_review").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("cid", "review_str")).alias("versions"),
    )
    return agg.filter(F.col("copies") > 1).withColumn("conflicting", F.col("versions") > 1)


def review_word_counts(reviews: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words of positive and of other reviews."""
    rows = reviews.filter(F.col("review_str").isNotNull()).select(
        keyword_flag("review_str").alias("positive_review"),
        remove_stop_words(tokenize("review_str")).alias("words"),
    )
    counts = (
        rows.select("positive_review", F.explode("words").alias("word"))
        .filter(F.col("word") != "")
        .groupBy("positive_review", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    ranked = top_k_per_group(counts, ["positive_review"], order, k, salt_by=["word"])
    return ranked.select("positive_review", F.col("rank").cast("int"), "word", "occurrences")


def sample_reviews_by_sentiment(
    reviews: DataFrame, row_key: list[str], fraction: float = 0.01, seed: int = 42, fractions: dict | None = None
) -> DataFrame:
    """A repeatable Bernoulli sample of classified reviews, per positive flag.

    ``row_key`` names columns that tell each row from all others, such as its file
    and its place there. Rows are drawn by a hash of seed and key, so the same
    seed and input give the same rows on any cluster.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.lit(None).cast("double")
    for flag, share in (fractions or {0: fraction, 1: fraction}).items():
        chance = F.when(keyword_flag("review_str") == flag, F.lit(float(share))).otherwise(chance)
    return classify_reviews(reviews.filter(draw < chance))


def review_entities(reviews: DataFrame) -> DataFrame:
    """One row per review id and customer: ``id_review, customerid, positive``.

    A review is positive when any of its rows is (a NULL flag counts as 0). When
    rows of one id disagree on the customer, the review belongs to each of them.
    One shuffle on ``id_review``; the per-id set of customers is tiny.
    """
    flagged = reviews.select(
        "id_review",
        review_customer_id("cid").alias("customerid"),
        F.coalesce(keyword_flag("review_str"), F.lit(0)).alias("flag"),
    )
    per_id = flagged.groupBy("id_review").agg(
        F.max("flag").alias("positive"),
        F.collect_set(F.struct("customerid")).alias("customers"),
    )
    return per_id.select(
        "id_review", F.explode("customers.customerid").alias("customerid"), F.col("positive").cast("int")
    )


# Reference SQL (DuckDB dialect, over a view ``movie_review``) stating what the
# operators above return; tests compare each operator with it.

_WS = r"[ \t\n\x0B\f\r]"
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_LEXICON_LIST = "[" + ", ".join(f"'{w}'" for w in POSITIVE_LEXICON) + "]"

# Spark lower-cases like Java (and Python): capital I with dot above becomes "i" plus a
# combining dot, where DuckDB gives a bare "i"; the SQL spells that out.
_LOWER = "lower(replace(review_str, '\u0130', 'i\u0307'))"

REVIEW_TOKENS_SQL = f"""
WITH base AS (
  SELECT *, {_LOWER} AS low, regexp_replace({_LOWER}, '{_WS}+$', '') AS stripped
  FROM movie_review
), tokens AS (
  SELECT *, CASE WHEN low IS NULL THEN NULL
                 WHEN length(low) > 0 AND length(stripped) = 0 THEN CAST([] AS VARCHAR[])
                 ELSE regexp_split_to_array(stripped, '{_WS}') END AS tokens
  FROM base
)
"""

CLASSIFY_REVIEWS_SQL = REVIEW_TOKENS_SQL + """
SELECT cid, id_review, CAST(list_contains(tokens, 'good') AS INTEGER) AS positive_review FROM tokens
"""

TOKENIZE_REVIEWS_SQL = REVIEW_TOKENS_SQL + f"""
SELECT cid, id_review, tokens, list_filter(tokens, lambda t: NOT list_contains({_STOP_LIST}, lower(t))) AS words
FROM tokens
"""

LEXICON_FLAG_REVIEWS_SQL = REVIEW_TOKENS_SQL + f"""
SELECT cid, id_review, CAST(list_has_any(tokens, {_LEXICON_LIST}) AS INTEGER) AS positive_review FROM tokens
"""

LIMIT_REVIEWS_SQL = """
WITH keyed AS (
  SELECT *, regexp_full_match(id_review, '[0-9]+') AS numeric_id,
         regexp_replace(id_review, '^0+', '') AS digits
  FROM movie_review
)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN numeric_id THEN 0 ELSE 1 END,
         CASE WHEN numeric_id THEN length(digits) END NULLS FIRST,
         CASE WHEN numeric_id THEN digits ELSE id_review END NULLS FIRST,
         cid NULLS FIRST, review_str NULLS FIRST, id_review NULLS FIRST) AS INTEGER) AS rank,
       cid, id_review, review_str
FROM keyed
QUALIFY rank <= 1000
"""

REVIEW_ID_CONFLICTS_SQL = """
SELECT id_review, count(*) AS copies, count(DISTINCT {'c': cid, 'r': review_str}) AS versions,
       count(DISTINCT {'c': cid, 'r': review_str}) > 1 AS conflicting
FROM movie_review GROUP BY id_review HAVING count(*) > 1
"""

REVIEW_WORD_COUNTS_SQL = REVIEW_TOKENS_SQL + f"""
, words AS (
  SELECT CAST(list_contains(tokens, 'good') AS INTEGER) AS positive_review,
         unnest(list_filter(tokens, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))) AS word
  FROM tokens WHERE review_str IS NOT NULL
), counts AS (
  SELECT positive_review, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY 1, 2
)
SELECT positive_review, CAST(row_number() OVER (PARTITION BY positive_review ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences
FROM counts QUALIFY rank <= 50
"""

REVIEW_ENTITIES_SQL = REVIEW_TOKENS_SQL + """
, flagged AS (
  SELECT id_review,
         CASE WHEN regexp_full_match(trim(cid), '[0-9]+') THEN TRY_CAST(trim(cid) AS INTEGER) END AS customerid,
         coalesce(CAST(list_contains(tokens, 'good') AS INTEGER), 0) AS flag
  FROM tokens
), positive AS (
  SELECT id_review, max(flag) AS positive FROM flagged GROUP BY id_review
), entities AS (
  SELECT DISTINCT f.id_review, f.customerid, p.positive FROM flagged f JOIN positive p USING (id_review)
)
"""

REVIEW_TOTALS_SQL = REVIEW_ENTITIES_SQL + """
SELECT customerid, CAST(count(*) AS INTEGER) AS review_count, CAST(sum(positive) AS INTEGER) AS review_score
FROM entities GROUP BY customerid
"""
