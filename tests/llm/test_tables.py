"""Empty tables, columns of clashing names, and what the classifiers and each pipeline stage keep. All texts are made up."""

import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopscope.llm import decontaminate, language, mixture, quality, suffixes, vectors

EXTRA = ["score", "rejected", "lang_pred", "n_words", "n_hit", "spot", "text_hash", "size", "block", "mix_shard", "part", "start"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
WORDS = {"en": "the and ing that with which from have this are were been their would there could other".split(),
         "de": "der und die nicht ist das mit auch werden über für schön eine sich wird einem haben".split(),
         "fr": "le et les des une pas que dans où être été avec pour sont leur cette plus".split()}


def _texts(seed=3, count=240):
    rnd = random.Random(seed)
    for i in range(count):
        lang = rnd.choice(list(WORDS))
        yield i, lang, " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", ",", "s"]) for _ in range(rnd.randint(15, 90)))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A dataset folder whose documents hold copies, benchmark passages and texts without letters."""
    rows = [[i, text, lang, f"s{i % 3}"] for i, lang, text in _texts()]
    rows += [[300, rows[0][1], "en", "s1"], [301, "+ + + 12 34", "en", "s1"], [302, None, None, None], [303, "", "de", None],
             [304, rows[5][1][:60] + " " + rows[7][1], "de", "s2"], [305, rows[7][1], "de", "s2"]]
    rows = [[*r, *(f"{c}{r[0]}" for c in EXTRA)] for r in rows]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(root + "/documents.parquet")
    spark.createDataFrame([("q1", rows[7][1]), ("q2", None)], "item_id string, text string").write.parquet(root + "/benchmark.parquet")
    return root, rows


def test_each_stage_keeps_rows_as_they_are(spark, corpus):
    root, rows = corpus
    known = {tuple(r) for r in rows}
    docs, kept = spark.read.parquet(root + "/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{root}/{uuid.uuid4().hex}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == spark.read.parquet(root + "/documents.parquet").columns
        got = docs.collect()
        assert set(map(tuple, got)) <= known, name
        kept[name] = [r.doc_id for r in got]
    languages, copies, clean, mixed = (set(k) for k in kept.values())
    assert not languages & {301, 302, 303} and len(languages) > 235
    assert languages - copies == {300, 305} and copies - clean == {7, 304}
    assert mixed <= clean and len(kept["source mixing"]) > len(mixed)
    order = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root).orderBy("start").collect()
    assert [r.doc_id for r in tokens] == order != sorted(order)


def test_empty_tables_give_no_rows(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(root + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs.withColumn("quality", F.lit(1)))).count() == 0


def test_other_columns_pass_through(spark, corpus):
    root, rows = corpus
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    own = {r[0]: r[4:] for r in rows}
    cut = decontaminate.remove_passages(docs, benchmark).collect()
    assert {r.doc_id: list(r)[4:] for r in cut} == own
    assert {r.doc_id: r.text_hash for r in suffixes.remove_repeats(docs).collect()} == {i: f"text_hash{i}" for i in own}
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(docs), shards=5)
    assert all(r.spot == f"spot{r.doc_id}" for r in mixed.collect())


def test_languages_of_texts_not_learnt_from(spark):
    docs = spark.createDataFrame([(i, lang, text) for i, lang, text in _texts(4, 600)], "doc_id long, lang string, text string")
    model = language.fit_languages(docs.filter("doc_id < 400"))
    found = language.identify_languages(docs.filter("doc_id >= 400"), model)
    assert found.filter("lang_pred = lang").count() > 190


def test_quality_of_texts_not_learnt_from(spark):
    def spoilt(text, i):
        return re.sub(r"[a-f]", lambda m: "#$%!"[i % 4], text.upper())

    rows = [(i, spoilt(text, i) if i % 2 else text, 1 - i % 2) for i, _, text in _texts(5, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.filter("doc_id < 400"))
    scored = quality.score_quality(docs.filter("doc_id >= 400"), model)
    assert scored.filter("(score >= 0.5) = (quality = 1)").count() > 190


@pytest.mark.parametrize("list_rows, level_lists", [(500, 1024), (10, 4)])
def test_vector_links_match_all_pairs(spark, monkeypatch, list_rows, level_lists):
    import numpy as np

    monkeypatch.setattr(vectors, "LIST_ROWS", list_rows)
    monkeypatch.setattr(vectors, "LEVEL_LISTS", level_lists)
    rnd = np.random.default_rng(2)
    base = rnd.normal(0, 1, (60, 12))
    rows = [(i, (base[i % 60] + rnd.normal(0, 0.09, 12) * (i >= 60)).astype(np.float32).tolist(), i % 60 % 4) for i in range(400)]
    rows += [(500, rows[3][1], 3), (501, rows[3][1], 0), (502, None, 1), (503, [0.0] * 12, 1), (504, [float("nan")] * 12, 1), (505, rows[3][1], None)]
    usable = [r for r in rows if r[0] < 502]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(usable), dtype=bool)
    root = np.array([r[0] for r in usable])
    for _ in usable:
        root = np.minimum(root, np.where(linked, root, 10_000).min(1))
    want = {r[0]: (int(linked[i].sum()), int(root[i])) for i, r in enumerate(usable)} | {i: (0, i) for i in (502, 503, 504, 505)}
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert linked.sum() > 500 and {r.vec_id: (r.n_links, r.component_id) for r in got} == want
