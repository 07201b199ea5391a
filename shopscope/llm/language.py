"""The language of a document, from averaged embeddings of its subwords.

Runs of two to four bytes of a text, white space and signs counted as one blank, are
hashed into buckets. Each bucket has an embedding; the mean over the whole text goes
through a linear softmax. Embeddings and softmax are fitted together by stochastic
gradient descent, and the scores are then calibrated on sample documents that the
fit has not seen: a document with a score of 0.8 has the stated language in eight
of ten cases. One whose score is under 0.5 is more likely wrong than right and is
rejected, as is one without a letter.

A null text and one without letters have the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopscope.llm.training import Adam, balanced_sample, held_out, softmax
from shopscope.llm.words import text_slices
from shopscope.sources.tables import table_path

SAMPLE = 3000  # labelled documents that the model is fitted on, over all languages
BUCKETS = 4096
DIMENSIONS = 16
REJECT_UNDER = 0.5
UNKNOWN = "und"


def _plain() -> np.ndarray:
    table = np.full(256, 0x20, np.uint8)
    for c in range(26):
        table[[65 + c, 97 + c]] = 97 + c
    table[128:] = np.arange(128, 256)
    return table


_PLAIN = _plain()


def subwords(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, how large a part of its subwords falls into each bucket."""
    n = len(bounds) - 1
    out = np.zeros(n * BUCKETS, np.float64)
    plain = _PLAIN[data].astype(np.uint32)
    row = np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))
    mixed = plain.copy()
    for size in (2, 3, 4):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ plain[size - 1:]
        bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(20)
        # a subword that reaches into the next text does not count
        inside = row[: len(bucket)] == row[size - 1:]
        out += np.bincount(row[: len(bucket)][inside] + bucket[inside], minlength=len(out))
    out = out.reshape(n, BUCKETS)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


class LanguageModel:
    """Languages and, for each bucket, what it adds to each language's score."""

    def __init__(self, features: np.ndarray, languages: list[str], rounds: int = 30) -> None:
        self.languages = sorted(set(languages))
        target = np.eye(len(self.languages))[[self.languages.index(x) for x in languages]]
        chance = np.random.default_rng(3)
        order = chance.permutation(len(features))
        check, fit = order[: len(order) // 5], order[len(order) // 5:]
        if not len(check):
            check = fit
        embed = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        output = chance.normal(0, 0.1, (DIMENSIONS, len(self.languages)))
        descent = Adam([embed, output], 0.02)
        scale = 100.0  # means over thousands of subwords are small
        for _ in range(rounds):
            for at in np.array_split(chance.permutation(fit), max(1, len(fit) // 64)):
                x = features[at] * scale
                hidden = x @ embed
                error = (softmax(hidden @ output) - target[at]) / max(1, len(at))
                descent.step([x.T @ (error @ output.T), hidden.T @ error])
        weights = embed @ output * scale
        # one factor for all scores, chosen on the documents kept from the fit
        raw = features[check] @ weights
        factors = np.geomspace(0.02, 5, 60)
        loss = [-np.log((softmax(raw * f) * target[check]).sum(1) + 1e-12).mean() for f in factors]
        self.weights = weights * factors[int(np.argmin(loss))]

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's most likely language, as its place in ``languages``, and its calibrated probability."""
        chances = softmax(subwords(data, bounds) @ self.weights)
        return chances.argmax(1), chances.max(1)


def fit_languages(labelled: DataFrame, most: int = SAMPLE) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (``doc_id, text, lang``), at most about ``most`` documents.

    None if no text with a letter has a language.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text", 1 << 20, 256):
                found = subwords(data, bounds).astype(np.float32)
                yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([x.tobytes() for x in found])], ["lang", "features"])

    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sample = balanced_sample(usable, "lang", most).mapInArrow(features, "lang string, features binary").collect()
    return None if not sample else LanguageModel(np.stack([np.frombuffer(r.features, np.float32) for r in sample]), [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; columns of these names are replaced.

    Without a model no language is known, and every text is rejected.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("lang_pred string, score double").fields])
    names = pa.array(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text", 1 << 20, 256):
                best, score = model.predict(data, bounds)
                yield pa.RecordBatch.from_arrays([*rows.columns, names.take(pa.array(best)), pa.array(score)], schema.names)

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(predict, schema)
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col("score")).otherwise(0.0),
    }).withColumn("rejected", F.col("score") < REJECT_UNDER)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of a dataset folder, learnt from those that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = fit_languages(docs.filter(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
