"""Document quality by attention over passages, learnt from document labels.

A label says that a document is bad, not where. So every passage of a text is
encoded, a gated attention weighs the passages against each other, and the weighted
mean decides. Encoder, attention and decision are fitted together on the labels of
whole documents; a text that is junk in one place only can thus be told from a clean
one, however long it is.

A passage is described by how often each kind of character follows each other kind,
how often a word repeats the one before, and how long its words are: the form of the
text, in any language. Null and empty texts are one empty passage and get its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopscope.llm.training import Adam, balanced_sample, held_out
from shopscope.llm.words import text_slices, word_hashes, words
from shopscope.sources.tables import table_path

SAMPLE = 3000  # labelled documents that the model is fitted on
PASSAGE_BYTES = 1024
ENCODED = 16
GOOD_FROM = 0.7
_KINDS = 8


def _kinds() -> np.ndarray:
    """Kinds of bytes: other signs, lower case, capitals, digits, blanks, line breaks, sentence signs, beyond ASCII."""
    kind = np.zeros(256, np.uint8)
    for number, own in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"-?()", range(128, 256)], 1):
        kind[list(own)] = number
    return kind


_KIND = _kinds()
_WORD = np.ones(256, np.uint8)
_WORD[[0x20, *range(0x09, 0x0E)]] = 0


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the rows + 1 bounds between the texts' passages."""
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_BYTES))
    firsts = np.append(0, np.cumsum(counts))
    total = int(firsts[-1])
    if not len(data):
        return np.zeros((total, _KINDS**2 + 2)), firsts
    text = np.repeat(np.arange(len(counts)), np.diff(bounds))
    passage = firsts[text] + (np.arange(len(data)) - bounds[text]) // PASSAGE_BYTES
    kind = _KIND[data].astype(np.int64)
    follows = np.bincount(passage[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:], minlength=total * _KINDS**2)
    size = np.maximum(np.bincount(passage, minlength=total), 1)
    starts, ends, _ = words(data, bounds, _WORD)
    hashes = word_hashes(data, starts, ends)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[starts[1:]] == text[starts[:-1]]))[: len(starts)]
    n_words = np.maximum(np.bincount(passage[starts], minlength=total), 1)
    repeats = np.bincount(passage[starts], again, total) / n_words
    length = np.log(size / n_words)
    return np.column_stack([np.sqrt(follows.reshape(total, -1) / size[:, None]), repeats, length]), firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel:
    """Weights of the passage encoder, the gated attention and the decision."""

    def __init__(self, bags: list[np.ndarray], good: np.ndarray, rounds: int = 40) -> None:
        chance = np.random.default_rng(3)
        every = np.concatenate(bags)
        self.mean, self.spread = every.mean(0), every.std(0) + 0.02

        def shape(*s: int) -> np.ndarray:
            return chance.normal(0, 1 / np.sqrt(s[0]), s)

        n = every.shape[1]
        self.weights = [shape(n, ENCODED), np.zeros(ENCODED), shape(ENCODED, ENCODED), shape(ENCODED, ENCODED),
                        shape(ENCODED), shape(ENCODED), np.zeros(1)]
        descent = Adam(self.weights, 0.005)
        for _ in range(rounds):
            for at in np.array_split(chance.permutation(len(bags)), max(1, len(bags) // 32)):
                firsts = np.append(0, np.cumsum([len(bags[i]) for i in at]))
                descent.step(self._gradients(np.concatenate([bags[i] for i in at]), firsts, good[at]))

    def _forward(self, rows: np.ndarray, firsts: np.ndarray) -> tuple:
        encode, shift, tanh_gate, sigmoid_gate, attend, decide, bias = self.weights
        x = (rows - self.mean) / self.spread
        h = np.tanh(x @ encode + shift)
        t, s = np.tanh(h @ tanh_gate), _sigmoid(h @ sigmoid_gate)
        bag = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        raw = (t * s) @ attend
        weight = np.exp(raw - np.maximum.reduceat(raw, firsts[:-1])[bag])
        weight /= np.add.reduceat(weight, firsts[:-1])[bag]
        z = np.add.reduceat(weight[:, None] * h, firsts[:-1])
        return x, h, t, s, bag, weight, z, _sigmoid(z @ decide + bias)

    def _gradients(self, rows: np.ndarray, firsts: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
        encode, shift, tanh_gate, sigmoid_gate, attend, decide, bias = self.weights
        x, h, t, s, bag, weight, z, score = self._forward(rows, firsts)
        error = (score - good) / len(good)
        to_z = error[:, None] * decide
        by_weight = (to_z[bag] * h).sum(1)
        to_raw = weight * (by_weight - np.add.reduceat(weight * by_weight, firsts[:-1])[bag])
        to_t, to_s = to_raw[:, None] * attend * s * (1 - t * t), to_raw[:, None] * attend * t * s * (1 - s)
        to_h = (weight[:, None] * to_z[bag] + to_t @ tanh_gate.T + to_s @ sigmoid_gate.T) * (1 - h * h)
        return [x.T @ to_h + 1e-5 * encode, to_h.sum(0), h.T @ to_t, h.T @ to_s, (t * s).T @ to_raw, z.T @ error, error.sum(keepdims=True)]

    def score(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The chance of each text to be good, from the features of its passages."""
        return self._forward(rows, firsts)[-1]


def fit_quality(labelled: DataFrame, most: int = SAMPLE) -> QualityModel | None:
    """Fit on a sample of ``labelled`` (``doc_id, text, quality``), at most about ``most`` documents; None without any."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text", 1 << 20):
                found, firsts = passages(data, bounds)
                bags = [found[a:b].astype(np.float32).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("quality"), pa.array(bags)], ["quality", "features"])

    sample = labelled.select("doc_id", "text", F.col("quality").cast("int"))
    sample = sample.mapInArrow(features, "quality int, features binary").collect()
    if not sample:
        return None
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, _KINDS**2 + 2).astype(np.float64) for r in sample]
    return QualityModel(bags, np.array([r.quality for r in sample], np.float64))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a column of that name is replaced. Without a model every score is 0.5."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(*passages(data, bounds)))], schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document of a dataset folder, learnt from labels that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).filter(~held_out() & F.col("quality").isin(0, 1))
    # the sampled labels are few, so only their documents' texts move
    chosen = balanced_sample(labels.select("doc_id", "quality").distinct(), "quality", SAMPLE)
    model = fit_quality(docs.join(F.broadcast(chosen), "doc_id"))
    found = score_quality(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
