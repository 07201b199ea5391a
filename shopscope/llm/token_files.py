"""Token ids of documents as ORC files, in ascending order of document id.

ORC packs the ids with its integer run-length encoding, keeps minima and maxima
of every stripe and row group, and a Bloom filter on the document id. A reader
takes stripes in parallel and skips those that cannot hold the ids it looks for.

Each file row holds ``doc_id``, its tokens, and where they start within its
part; the starts over the whole set follow from one sum per part. Rows with the
same id all stay, next to each other and ordered by text; a null id comes first.
A null or empty text has only the end id. No documents give no rows.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.encoders import WordEncoder
from shopscope.llm.words import text_slices
from shopscope.session import work_path
from shopscope.sources.tables import table_path

END_ID = 2
_STORED = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, order: Sequence[Column] = ()) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with a tokenizer file and write the ids below ``path``.

    Documents lie in the given ``order``, or else by ascending id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text"):
                ids, at = encoder.encode(data, bounds)
                ids = np.insert(ids, at[1:], end_id).astype(np.int32)
                at = at + np.arange(len(at))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                    pa.array(written + at[:-1]), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)),
                ], ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                written += len(ids)

    keys = [key.alias(f"key_{i}") for i, key in enumerate(order or [F.col("doc_id").cast("long"), F.xxhash64("text")])]
    place = [F.col(f"key_{i}").asc_nulls_first() for i in range(len(keys))]
    (
        docs.select(F.col("doc_id").cast("long"), "text", *keys)
        .repartitionByRange(*place).sortWithinPartitions(*place).select("doc_id", "text")
        .mapInArrow(encode, _STORED)
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000").orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of all documents, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before this one. A list of ids
    reaches the scan, which skips stripes by their ranges and Bloom filters.
    """
    stored = spark.read.schema(_STORED).orc(path)
    # one row per file, so the running sum and the broadcast stay small at any size
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    parts = parts.select("part", before.alias("before"))
    wanted = stored if doc_ids is None else stored.filter(F.col("doc_id").isin(doc_ids))
    return wanted.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("tokens")
            at, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer: str, order: Sequence[Column] = ()) -> DataFrame:
    """Write ``docs`` to a new set of token files in the shared folder and list it, with checksums."""
    path = work_path(docs.sparkSession, "token_files", uuid.uuid4().hex)
    write_token_files(docs, path, tokenizer, order=order)
    return token_checksums(read_token_files(docs.sparkSession, path))


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a dataset folder as token files: what each one holds, read back."""
    return store_tokens(spark.read.parquet(table_path(root, "documents")), word_tokenizer())
