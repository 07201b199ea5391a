import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from shopscope.functions.text import ENGLISH_STOP_WORDS, keyword_flag, lexicon_flag, remove_stop_words, tokenize

CASES = [
    ("A GOOD film", ["a", "good", "film"], 1, 1),
    ("not good", ["not", "good"], 1, 1),
    ("good.", ["good."], 0, 0),
    ("goodness", ["goodness"], 0, 0),
    ("fast-moving\tplot", ["fast-moving", "plot"], 0, 1),
    (" a  b  ", ["", "a", "", "b"], 0, 0),
    ("", [""], 0, 0),
    ("  ", [], 0, 0),
    (None, None, None, None),
    ("(good)", ["(good)"], 0, 0),
    ("ＧＯＯＤ film", ["ｇｏｏｄ", "film"], 0, 0),
    ("good film", ["good film"], 0, 0),
    ("x\x0bgood", ["x", "good"], 1, 1),
    ("good\r\n", ["good"], 1, 1),
    ("Best!", ["best!"], 0, 0),
    ("so nice", ["so", "nice"], 0, 1),
    ("good ", ["good "], 0, 0),
]


def test_tokens_and_flags(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select(
        "i", tokenize("t").alias("tok"), keyword_flag("t").alias("kw"), lexicon_flag(tokenize("t")).alias("lx")
    ).orderBy("i").collect()
    for row, (text, tokens, kw, lx) in zip(rows, CASES):
        assert row.tok == tokens, text
        assert row.kw == kw, text
        assert row.lx == lx, text


def test_keyword_flag_equals_token_membership(spark):
    # made-up review fragments mixing whitespace kinds and punctuation
    pieces = ["good", "GOOD", "good.", " ", "\t", "\n", "\x0b", "\f", "\r", "bad", "goody", "", " "]
    import itertools
    texts = ["".join(p) for p in itertools.product(pieces, repeat=3)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    bad = df.filter(
        keyword_flag("t") != F.array_contains(tokenize("t"), "good").cast("int")
    ).count()
    assert bad == 0


def test_stop_words_match_spark(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_matches_spark_ml_on_non_null(spark):
    texts = ["Hello  World ", " lead", "a\tb\nc", "UPPER lower", "x  ", "trail\n\n", "mid  dle"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ml = Tokenizer(inputCol="t", outputCol="ml").transform(df)
    got = ml.select("ml", tokenize("t").alias("ours")).collect()
    for r in got:
        assert r.ml == r.ours


def test_stop_word_removal_matches_spark_ml(spark):
    df = spark.createDataFrame([(["The", "film", "is", "", "good", "THE", "i'm", "film"],)], "w array<string>")
    ml = StopWordsRemover(inputCol="w", outputCol="ml").transform(df)
    r = ml.select("ml", remove_stop_words("w").alias("ours")).first()
    assert r.ml == r.ours == ["film", "", "good", "film"]


@pytest.mark.parametrize("word", ["good", "fast-moving"])
def test_keyword_with_punctuation_in_word(spark, word):
    df = spark.createDataFrame([(f"so {word} indeed",), (f"{word}!",)], "t string")
    assert [r[0] for r in df.select(keyword_flag("t", word)).collect()] == [1, 0]
