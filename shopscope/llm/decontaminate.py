"""Removing benchmark passages from training text.

A model that has read its test questions scores too well. Every item of the
benchmark is cut into windows of 13 consecutive words (an item of fewer words is
one window); wherever a document holds one of them word for word, those words are
hit. A document is contaminated when at least one word in twenty is hit.

The windows' hashes go to every executor as a set, and each task scans its own
documents: a window of a document whose hash is in the set is checked against the
words themselves. A benchmark of more than ``MAX_WINDOWS`` windows is scanned for
in parts, one after the other, so the set stays small whatever the benchmark.

Letters A-Z count as a-z; everything that is not a letter, a digit or beyond ASCII
separates words. Null or wordless documents have no hits; null or wordless items
match nothing. Repeated rows all come back; items that share an id count once,
and an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopscope.llm.columns import pass_through
from shopscope.llm.words import text_slices, word_hashes, word_table, words
from shopscope.session import checkpointed
from shopscope.sources.tables import table_path

MAX_WINDOWS = 200_000  # benchmark windows held by a task at a time
_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_RESULTS = "n_words long, n_hit long, items array<string>, hit_spans array<struct<start:int,end:int>>"


def _window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` words in a row."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ hashes[i: i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class WindowSet:
    """The windows of benchmark items: by number of words, their hashes and, by their words, the items."""

    def __init__(self, items: list[tuple[str | None, str]], n: int) -> None:
        table = word_table(_LETTERS)
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for item_id, text in items:
            raw = text.encode().lower()
            data = np.frombuffer(raw, np.uint8)
            starts, ends, _ = words(data, np.array([0, len(data)]), table)
            if not len(starts):
                continue
            size = min(n, len(starts))
            hashes.setdefault(size, []).append(_window_hashes(word_hashes(data, starts, ends), size))
            found = [raw[a:b] for a, b in zip(starts, ends)]
            for i in range(len(found) - size + 1):
                self.items.setdefault(b" ".join(found[i: i + size]), set()).update([] if item_id is None else [item_id])
        self.hashes = {size: np.unique(np.concatenate(h)) for size, h in hashes.items()}
        self.maybe = {size: np.zeros(1 << 20, bool) for size in self.hashes}
        for size, h in self.hashes.items():
            self.maybe[size][h >> np.uint64(44)] = True

    def find(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """``(first word, number of words, items)`` of every window that occurs within one text."""
        hashes, found = word_hashes(np.frombuffer(raw, np.uint8), starts, ends), []
        for size, known in self.hashes.items():
            windows = _window_hashes(hashes, size)
            at = np.flatnonzero(self.maybe[size][windows >> np.uint64(44)])
            at = at[np.isin(windows[at], known)]
            last = bounds[np.searchsorted(bounds, at, "right")]  # the end of the text that the window starts in
            for i in at[at + size <= last].tolist():
                items = self.items.get(b" ".join(raw[a:b] for a, b in zip(starts[i: i + size], ends[i: i + size])))
                if items is not None:
                    found.append((i, size, items))
        return sorted(found, key=lambda x: x[:2])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, n: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (ids found, in order) and ``hit_spans``.

    ``hit_spans`` are the runs of hit words as bytes of the UTF-8 text, end excluded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    # an item has fewer windows than bytes
    n_parts = 1 + int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * MAX_WINDOWS))
    results = StructType.fromDDL(_RESULTS)
    out = docs.drop(*results.names)
    schema, width = StructType([*out.schema.fields, *results.fields]), len(out.columns)
    table = word_table(_LETTERS)

    for part in range(n_parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_parts)) == part).collect()
        windows = WindowSet([tuple(r) for r in rows], n)

        def scan(batches: Iterator[pa.RecordBatch], windows=windows, first=part == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, bounds in text_slices(batch, "text"):
                    raw = data.tobytes().lower()
                    starts, ends, texts = words(np.frombuffer(raw, np.uint8), bounds, table)
                    hit, listed = np.zeros(len(starts) + 1, np.int64), {}
                    for i, size, found in windows.find(raw, starts, ends, texts):
                        hit[i] += 1
                        hit[i + size] -= 1
                        listed.setdefault(int(np.searchsorted(texts, i, "right")) - 1, set()).update(found)
                    hit = np.cumsum(hit)[:-1] > 0
                    if not first:  # what earlier parts have found
                        for i, (spans, known) in enumerate(zip(rows.column("hit_spans").to_pylist(), rows.column("items").to_pylist())):
                            for s in spans:
                                a, b = np.searchsorted(starts, [bounds[i] + s["start"], bounds[i] + s["end"]])
                                hit[a:b] = True
                            if known:
                                listed.setdefault(i, set()).update(known)
                    # runs of hit words; a run ends with its text
                    edge = np.zeros(len(starts) + 1, bool)
                    edge[texts] = True
                    run_starts = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
                    run_ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False)))
                    run_text = np.searchsorted(texts, run_starts, "right") - 1
                    spans = pa.StructArray.from_arrays(
                        [pa.array((starts[run_starts] - bounds[run_text]).astype(np.int32)), pa.array((ends[run_ends] - bounds[run_text]).astype(np.int32))],
                        ["start", "end"])
                    at = np.searchsorted(run_text, np.arange(len(rows) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns[:width], pa.array(np.diff(texts)),
                         pa.array(np.diff(np.append(0, np.cumsum(hit))[texts])),
                         pa.array([sorted(listed.get(i, ())) for i in range(len(rows))], pa.list_(pa.string())),
                         pa.ListArray.from_arrays(pa.array(at), spans)],
                        schema.names)

        out = (out if part == 0 else checkpointed(out)).mapInArrow(scan, schema)
    return out


def contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others stay as they are."""
    return pass_through(docs, {"text"}, lambda rows: find_overlaps(rows, benchmark).filter(~contaminated()))


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit passage cut out of its text, and no document removed."""
    @F.pandas_udf("string")
    def cut(texts, spans):
        def one(text, found):
            if text is None or not len(found):
                return text
            raw, kept, at = text.encode(), [], 0
            for s in found:
                kept.append(raw[at: s["start"]])
                at = s["end"]
            return b"".join([*kept, raw[at:]]).decode()

        return texts.combine(spans, one)

    return pass_through(docs, {"text"}, lambda rows: find_overlaps(rows, benchmark).withColumn("text", cut("text", "hit_spans")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of the benchmark each document of a dataset folder holds."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
