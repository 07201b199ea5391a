"""Quality rules against a plain computation. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from shopscope.llm.line_rules import apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, host string, lost string, line string"


def _measures(text):
    words = WORD.findall(text or "")
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i: i + 8])].append(i)
    repeated = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def _normal(line):
    return re.sub("[0-9]", "0", re.sub(r"[\x20\x09-\x0D]+", " ", line.lower())).strip(" ")


def _verdicts(rows, share, least):
    """(words left, kept, clean text) of each row, by counting the lines of each source's different documents."""
    documents = defaultdict(set)
    for _, text, source, *_ in rows:
        documents[source].add(frozenset(_normal(x) for x in (text or "").split("\n") if WORD.search(x)))
    frequent = {s: {x for x, n in Counter(x for d in ds for x in d).items() if n > least and n > share * len(ds)} for s, ds in documents.items()}
    for _, text, source, *_ in rows:
        lines = (text or "").split("\n")
        clean = "\n".join(x for x in lines if not WORD.search(x) or _normal(x) not in frequent[source])
        n, left = len(WORD.findall(text or "")), len(WORD.findall(clean))
        yield left, not _measures(text)[5] and left >= 20 and 2 * left >= n, clean


def test_rules_match_a_plain_computation(spark):
    rnd = random.Random(8)
    fresh = lambda k: " ".join("".join(rnd.choices("abcdeéß日$#1", k=rnd.randint(1, 6))) for _ in range(k))
    texts = [f"Home | Menu {i}\n{fresh(30)}\n\nAll  rights reserved\t{2000 + i}" for i in range(40)]
    texts += [f"{fresh(12)}\nMENU | " + "home of the long and winding line that many documents hold " * 2 for _ in range(20)]
    texts += [None, "", " \n\t\n", "one", "na " * 500, fresh(40) + "\n" + texts[0], texts[0] + "\n" + texts[0], fresh(8) + "\r\n" + fresh(30)]
    again = fresh(10)
    texts += [f"{again} {fresh(50)} {again}", f"{again} {again}", fresh(7), fresh(20_000), texts[3], texts[3]]
    rows = [(i, t, ["s1", "s1", "s2", None][i % 4], "x", "y", None) for i, t in enumerate(texts)] + [(3, texts[3], None, "x", "y", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for share, least in ((0.2, 3), (0.9, 0)):
        got = apply_rules(docs, share=share, least=least).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left", "kept", "clean_text")
        want = [(r[0], *_measures(r[1]), *v) for r, v in zip(rows, _verdicts(rows, share, least))]
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert apply_rules(docs.limit(0)).count() == 0


def test_copies_are_not_boilerplate(spark):
    text = "\n".join(" ".join(c * n for n in range(1, 9)) for c in "abcdefgh")
    rows = [(i, text if i < 50 else f"{text} {chr(97 + i % 26) * (i // 26)}", "s", "", "", "") for i in range(52)]
    assert apply_rules(spark.createDataFrame(rows, SCHEMA)).filter("kept").count() == 52
