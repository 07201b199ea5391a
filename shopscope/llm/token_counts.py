"""Token counts of documents, with a cache of counts by content.

Corpora are counted again and again, for budgets, mixtures and length limits,
and most texts have not changed. The cache maps a digest of the text and a
digest of the tokenizer file to the count. A run joins its documents to the
stored counts, encodes each distinct text that is missing once, and appends it.

The text's digest covers the text as it is, since any rewriting could change its
tokens; only null is taken for the empty text, which has no tokens. Every input
row comes back, repeated rows too. Columns named like the results are replaced.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.encoders import PieceCounter
from shopscope.llm.words import text_slices
from shopscope.session import checkpointed, work_path
from shopscope.sources.tables import table_path

_CACHE = "tokenizer string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, model: str, cache: str, limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is a sentencepiece model file, ``cache`` the folder of stored
    counts, which the first run makes.
    """
    spark = docs.sparkSession
    with open(model, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.of(model)
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(rows)), rows.column("_digest"), pa.array(counter.count(data, bounds))],
                    ["tokenizer", "digest", "n_tokens"])

    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("_digest")
    # copies combine before the shuffle, so a text that fills a third of the rows is one row of a few tasks
    distinct = docs.select(digest, text.alias("_text")).dropDuplicates(["_digest"])
    if _exists(spark, cache):
        distinct = distinct.join(_stored(spark, cache, version), "_digest", "left_anti")
    distinct.mapInArrow(encode, _CACHE).write.mode("append").parquet(cache)
    # two runs at once may both have added a text
    counts = checkpointed(_stored(spark, cache, version).dropDuplicates(["_digest"]))
    return (
        docs.withColumn("_digest", digest).withColumn("n_bytes", F.octet_length(text).cast("long"))
        .join(counts, "_digest")
        .withColumn("over_limit", F.col("n_tokens") > limit).drop("_digest")
    )


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    stored = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version)
    return stored.select(F.col("digest").alias("_digest"), "n_tokens")


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents of a dataset folder, from a cache that starts empty."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    counted = count_tokens(docs, model, work_path(spark, "token_counts", uuid.uuid4().hex))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
