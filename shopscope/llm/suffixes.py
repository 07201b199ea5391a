"""Removing long passages that a corpus repeats, by suffix arrays of the places that repeat.

Every byte goes that lies in a string of ``length`` bytes which also starts anywhere
else, in the same document or another. Strings are judged on the input, and never
reach over the end of a document.

A suffix array of the whole corpus would be many times its size, so the work is cut
by content. Of the short grams inside a string of ``length`` bytes, the one with the
smallest hash is its anchor: equal strings have equal anchors at the same place.
Neighbouring strings mostly share their anchor and form a segment. Only segments
whose anchor occurs again can hold a repeated string. Equal segments are counted and
kept once; those that occur once, at the edges of repeated passages, are sorted
together with the others of their anchor, and neighbours in the suffix array with a
common prefix of ``length`` bytes or more are repeated.

The sort has two stages: only suffixes smaller than their successors are compared;
a scan over the buckets of first bytes then puts each other suffix in its place, right
after its successor has got one. Anchors with very many different segments are not
sorted in one task: their strings are grouped by content instead.

A null text has no bytes. Rows with the same id and text are different documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shopscope.llm.words import text_slices, word_hashes
from shopscope.session import checkpointed, work_path
from shopscope.sources.tables import table_path

LENGTH = 200
GRAM = 64  # eight times a power of two; long ones seldom occur again by chance
SORTED_BYTES = 256 << 10  # text sorted together, on average
MOST_SEGMENTS = 500  # different segments of an anchor that are sorted in one task
PIECE = 8  # strings at neighbouring distances from a very frequent anchor that are counted together


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text``, ordered by their first ``depth`` bytes at least."""
    codes = np.frombuffer(text, np.uint8)
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    # a suffix is smaller than its successor if the next different byte is larger; the last one is not
    step = np.sign(np.diff(codes.astype(np.int16), append=-1))
    turns = np.flatnonzero(step)
    smaller = step[turns[np.searchsorted(turns, np.arange(n))]] > 0
    compared = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i: i + depth])
    # within the bucket of a first byte, the compared suffixes come last
    ends = np.cumsum(np.bincount(codes, minlength=256))
    fronts = (ends - np.bincount(codes, minlength=256)).tolist()
    sizes = np.bincount(codes[smaller], minlength=256)
    order = np.full(n, -1)
    order[np.repeat(ends - sizes - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(compared))] = compared
    order, smaller = order.tolist(), smaller.tolist()
    order[fronts[text[-1]]] = n - 1
    fronts[text[-1]] += 1
    for at in range(n):
        before = order[at] - 1
        if before >= 0 and not smaller[before]:
            first = text[before]
            order[fronts[first]] = before
            fronts[first] += 1
    return np.array(order)


def repeated_starts(segments: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each segment, the starts of its strings of ``length`` bytes that also start elsewhere."""
    text = b"".join(segments)
    bounds = np.append(0, np.cumsum([len(s) for s in segments]))
    order = suffix_array(text, length)
    order = order[order + length <= bounds[np.searchsorted(bounds, order, "right")]]  # strings within a segment
    starts = order.tolist()
    same = np.array([text[a: a + length] == text[b: b + length] for a, b in zip(starts, starts[1:])], bool)
    found = np.sort(order[np.append(same, False) | np.append(False, same)] if len(order) else order)
    at = np.searchsorted(found, bounds)
    return [found[a:b] - s for a, b, s in zip(at[:-1], at[1:], bounds[:-1])]


def anchors_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all grams, and for each string of ``length`` bytes where its anchor starts."""
    window = length - GRAM + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    grams, width = eight[: len(data) - 7], 8
    while width < GRAM:  # the hash of a gram from those of its halves
        grams = (grams[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ grams[width:]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        grams, width = grams ^ (grams >> np.uint64(32)), 2 * width
    # the smallest hash of each window, and among equal ones the first, by doubling the window
    least, width = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = window - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return grams, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchored_segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings, anchor and digest of every segment."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 5
    grams, anchor = anchors_of(data, length)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    whole = np.arange(n) + length <= bounds[text + 1]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(change & whole)
    last_of_text = np.maximum(bounds[text[first] + 1] - length + 1, 0)
    end = np.minimum(np.append(np.flatnonzero(change), n)[np.searchsorted(np.flatnonzero(change), first) + 1], last_of_text)
    digest = word_hashes(data, first, end + length - 1).view(np.int64)
    return text[first], first - bounds[text[first]], end - first, grams[anchor[first]].view(np.int64), digest


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet in the shared folder: a checkpoint of a third of the size."""
    path = work_path(rows.sparkSession, "repeats", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` as compressed bytes, for the way to other tasks."""
    schema = StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema.fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else compress(t.encode()) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(pack, schema)


def unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    expand = zstandard.ZstdDecompressor().decompress
    texts = pa.array([None if t is None else expand(t) for t in batch.column(at).to_pylist()], pa.binary())
    return batch.set_column(at, "text", texts.cast(pa.string()))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_hash, start, n`` runs of strings that start elsewhere too; ``docs`` has ``doc_id, text_hash, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text", 1 << 20):
                text, *found = anchored_segments(data, bounds, length)
                own = rows.select(["doc_id", "text_hash"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found)], ["doc_id", "text_hash", "start", "n", "anchor", "digest"])

    place = "doc_id long, text_hash long, start long, n long"
    segments = docs.mapInArrow(cut, f"{place}, anchor long, digest long")
    again = checkpointed(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor"))
    segments = stored(segments.join(again, "anchor"))

    # equal segments are one, with a count; the first stands for all
    kinds = stored(segments.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "text_hash", "start", "n")).alias("at")))
    equal = segments.join(checkpointed(kinds.filter("times > 1").select("anchor", "digest")), ["anchor", "digest"])
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least"), F.sum(F.col("at.n") + length).alias("bytes"))
    anchors = checkpointed(anchors.filter("kinds > 1 and least = 1"))
    sizes = anchors.agg(F.sum(F.when(F.col("kinds") <= MOST_SEGMENTS, F.col("bytes")))).first()
    shards = 1 + int(sizes[0] or 0) // SORTED_BYTES

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expand = zstandard.ZstdDecompressor().decompress
            for text, rows in zip(batch.column("text"), batch.column("wanted")):
                raw, rows = expand(text.as_py()), rows.as_py()
                for r in rows:
                    r["content"] = raw[r["start"]: r["start"] + r["n"] + length - 1]
                yield pa.RecordBatch.from_pylist([x for r in rows for x in (pieces(r) if r["kinds"] > MOST_SEGMENTS else [r])], schema)

    def pieces(row: dict) -> Iterator[dict]:
        """Cuts at fixed distances from the anchor; what all strings of a piece share becomes its anchor."""
        _, anchor = anchors_of(np.frombuffer(row["content"], np.uint8), length)
        for first in range(int(anchor[0]) % PIECE + 1 - PIECE, row["n"], PIECE):
            a, b = max(first, 0), min(first + PIECE, row["n"])
            core = xxhash.xxh64_intdigest(row["content"][first + PIECE - 1: first + length]) - 2**63
            yield {**row, "start": row["start"] + a, "n": b - a, "content": row["content"][a: b + length - 1], "anchor": core}

    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("n", pa.int64()),
                        ("anchor", pa.int64()), ("times", pa.int64()), ("kinds", pa.int64()), ("content", pa.binary())])
    wanted = kinds.join(anchors.select("anchor", "kinds"), "anchor").select("at.*", "anchor", "times", "kinds")
    wanted = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("*")).alias("wanted"))
    wanted = wanted.toDF("_id", "_hash", "wanted")
    found = packed(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("text", "wanted")
    found = stored(found.mapInArrow(contents, f"{place}, anchor long, times long, kinds long, content binary"))

    def sort(shard: pa.Table) -> pa.Table:
        starts = repeated_starts(shard["content"].to_pylist(), length)
        once = shard["times"].to_numpy() == 1
        rows = np.repeat(np.arange(len(starts)), [len(s) if o else 0 for s, o in zip(starts, once)])
        more = np.concatenate([np.empty(0, np.int64), *(s for s, o in zip(starts, once) if o)])
        own = shard.select(["doc_id", "text_hash"]).take(pa.array(rows))
        start = shard["start"].to_numpy()[rows] + more
        return pa.table([*own.columns, pa.array(start), pa.array(np.ones(len(rows), np.int64))], ["doc_id", "text_hash", "start", "n"])

    few = found.filter(F.col("kinds") <= MOST_SEGMENTS).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    edges = few.groupBy("shard").applyInArrow(sort, place)
    # of anchors with many segments: equal pieces, then the strings of pieces that differ but share an anchor
    pieces_of = found.filter(F.col("kinds") > MOST_SEGMENTS).withColumn("digest", F.xxhash64("content"))
    counted = stored(pieces_of.groupBy("anchor", "digest").agg(
        F.sum("times").alias("total"), F.min(F.struct("doc_id", "text_hash", "start", "n", "content")).alias("at")))
    whole = pieces_of.filter("times = 1").join(checkpointed(counted.filter("total > 1").select("anchor", "digest")), ["anchor", "digest"])
    mixed = checkpointed(counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces")).filter("pieces > 1").select("anchor"))
    single = counted.join(mixed, "anchor").select("total", "at.*").withColumn("i", F.explode(F.expr("sequence(0L, n - 1)")))
    single = single.withColumn("string", F.unhex(F.sha2(F.expr(f"substring(content, int(i) + 1, {length})"), 256)))
    often = checkpointed(single.groupBy("string").agg(F.sum("total").alias("total")).filter("total > 1").select("string"))
    strings = single.filter("total = 1").join(often, "string").select("doc_id", "text_hash", (F.col("start") + F.col("i")).alias("start"), F.lit(1).cast("long").alias("n"))
    runs = [x.select("doc_id", "text_hash", "start", "n") for x in (equal, edges, whole, strings)]
    return reduce(DataFrame.unionByName, runs)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept``, the text's bytes without repeated ones, ``n_removed`` and ``n_spans``.

    ``kept`` is binary: a repeated string may start or end within a character.
    """
    results = StructType.fromDDL("kept binary, n_removed long, n_spans long")
    docs = docs.drop(*results.names)
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    repeats = find_repeats(keyed.select(F.col("doc_id").cast("long"), F.col("_text_hash").alias("text_hash"), "text"), length)
    repeats = repeats.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list(F.struct("start", "n")).alias("_runs"))
    keyed = packed(keyed).join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    schema = StructType([*docs.schema.fields, *results.fields])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(unpacked, batches):
            runs = batch.column("_runs")
            at, first, n = runs.offsets.to_numpy(), runs.values.field("start").to_numpy(), runs.values.field("n").to_numpy()
            done = 0
            for rows, data, bounds in text_slices(batch, "text"):
                own = slice(at[done], at[done + len(rows)])
                text = np.repeat(np.arange(len(rows)), np.diff(at[done: done + len(rows) + 1]))
                change = np.bincount(bounds[text] + first[own], minlength=len(data) + 1)
                change = change - np.bincount(bounds[text] + first[own] + n[own] + length - 1, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
                begins[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
                sums = [np.append(0, np.cumsum(x))[bounds] for x in (gone, begins)]
                kept = data[~gone].tobytes()
                ends = bounds - sums[0]
                kept = pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(schema) - 3], kept, *(pa.array(np.diff(s)) for s in sums)], schema.names)
                done += len(rows)

    return keyed.select(*docs.columns, "_runs").mapInArrow(remove, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document of a dataset folder without the passages that repeat."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
