"""Streaming versions of the review, log and purchase jobs.

Sources are file streams (new files under a folder, or a Parquet dataset read
as a stream); every query keeps its progress in a checkpoint folder, so a
restart resumes where it stopped. Exactly-once output comes from Spark's file
sink (for append-only results) or from ``foreachBatch`` writes that replace the
batch's own folder (for combined results), which a replay cannot apply twice.

``run_available`` processes what is present now and stops (``availableNow``);
a long-running deployment starts the same query with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopscope.functions.conform import PURCHASE_COLUMNS, PURCHASES, typed_columns
from shopscope.functions.dates import strict_iso_date
from shopscope.functions.xml import LOG_FIELDS
from shopscope.operators import logs as log_ops
from shopscope.operators import purchases as purchase_ops
from shopscope.operators import reviews as review_ops
from shopscope.sources.deliveries import semi_join
from shopscope.streaming.tables import first_by_key, read_batches, write_batch

UNKNOWN = "unknown"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, like: DataFrame, files_per_trigger: int = 1000) -> DataFrame:
    """A file stream of Parquet data with the schema of ``like``.

    ``path`` is a folder that receives new files, or a single file; the stream
    source only takes folders and patterns, so a file is given as a pattern that
    matches just itself. ``files_per_trigger`` bounds the size of a micro-batch,
    not what is read: results do not depend on how files fall into batches.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(like.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def classify_reviews_stream(stream: DataFrame, sink_path: str, checkpoint: str) -> DataStreamWriter:
    """Append classified reviews to a Parquet dataset; the file sink commits each batch once."""
    return (
        review_ops.classify_reviews(stream).writeStream.format("parquet")
        .option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append")
    )


def parse_logs_dedup_stream(stream: DataFrame, table_path: str, quarantine_path: str,
                            checkpoint: str) -> DataStreamWriter:
    """Keep the first-received parseable log per review; quarantine unparseable rows.

    Each batch stores its earliest row per id (ties by smallest log text);
    ``first_logs`` picks the earliest over all batches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = log_ops.parsed_logs(batch).cache()
        try:
            bad = parsed.filter(~F.col("well_formed")).select("id_review", "log", "received_at")
            write_batch(bad, quarantine_path, batch_id)
            good = parsed.filter("well_formed").select("id_review", "received_at", "log", *LOG_FIELDS)
            write_batch(first_by_key(good, ["id_review"], ["received_at", "log"]), table_path, batch_id)
        finally:
            parsed.unpersist()

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)


def first_logs(spark: SparkSession, table_path: str) -> DataFrame:
    """The first-received parseable log of every review, over all batches."""
    return first_by_key(read_batches(spark, table_path), ["id_review"], ["received_at", "log"])


def daily_device_activity_stream(stream: DataFrame, table_path: str, checkpoint: str,
                                 allowed_days: int = 3) -> DataStreamWriter:
    """Log counts per log date and device, with late rows counted apart.

    A row is on time when it lands less than ``allowed_days`` after the start of
    its log date, whatever else has been seen before it. Each batch stores its
    own counts and ``device_activity`` adds them up, so files may come in any
    order, and a log date far in the future affects no other date.
    """
    start = F.to_timestamp(F.col("log_date"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = log_ops.parsed_logs(batch).filter("well_formed").select(
            strict_iso_date("logDate").alias("log_date"),
            F.coalesce("device", F.lit(UNKNOWN)).alias("device"),
            "received_at",
        ).filter(F.col("log_date").isNotNull())
        late = F.coalesce(F.col("received_at") >= start + F.expr(f"INTERVAL {allowed_days} DAYS"), F.lit(False))
        counts = rows.groupBy("log_date", "device", late.alias("late")).agg(F.count(F.lit(1)).alias("logs"))
        write_batch(counts, table_path, batch_id)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)


def device_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """``log_date, device, late, logs`` over all batches."""
    counts = read_batches(spark, table_path)
    return counts.groupBy("log_date", "device", "late").agg(F.sum("logs").alias("logs"))


def ingest_purchase_files_stream(stream: DataFrame, table_path: str, quarantine_path: str,
                                 checkpoint: str, revenue_path: str | None = None) -> DataStreamWriter:
    """Load purchase files as they arrive, and keep daily revenue per country.

    A daily file (``file_name``) may come in several part files. Parts in one
    folder belong to one delivery and add up, but a part that holds the very lines
    of another one is that part delivered again and counts once; the same daily file
    in another folder is a new delivery, which replaces the earlier one. Each batch
    stores its accepted lines, rejected lines and revenue sums with their delivery
    and part, and notes in ``<table_path>_deliveries`` when each part was written
    and the sum of its lines' hashes. ``current_lines`` and ``daily_revenue`` read the
    newest delivery of each file.

    ``stream`` must come straight from a file source, which knows where each row lies.
    """
    part = F.col("_metadata.file_path")
    source = stream.select(
        "*",
        F.left(part, F.length(part) - F.length(F.substring_index(part, "/", -1))).alias("delivery"),
        part.alias("part"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    rejected = F.col("reason").isNotNull()

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = purchase_ops.conform_purchases(batch.withColumn("hash", F.xxhash64(*purchase_ops.RAW_COLUMNS)))
        # all tables are written from one reading of the files, which keeps the raw text of rejected lines only
        lines = lines.select(
            "file_name", "delivery", "part", "written_at", "hash", "reason", *typed_columns(PURCHASES),
            F.when(rejected, F.struct(*purchase_ops.RAW_COLUMNS)).alias("raw"),
        ).cache()
        try:
            parts = lines.groupBy("file_name", "delivery", "part").agg(
                F.min("written_at").alias("written_at"), F.count(F.lit(1)).alias("lines"),
                F.sum(F.col("hash").cast("decimal(38,0)")).alias("hashes"))
            write_batch(parts, f"{table_path}_deliveries", batch_id)
            accepted = lines.filter(~rejected).select("file_name", *PURCHASE_COLUMNS, "delivery", "part")
            write_batch(accepted, table_path, batch_id)
            write_batch(lines.filter(rejected).select("raw.*", "reason", "delivery", "part"), quarantine_path, batch_id)
            if revenue_path is not None:
                write_batch(purchase_ops.daily_revenue(accepted, "file_name", "delivery", "part"), revenue_path, batch_id)
        finally:
            lines.unpersist()

    return source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)


def current_lines(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Rows of ``path`` (lines, rejects or revenue sums) that belong to the newest delivery of their file.

    The newest delivery is the one whose first part was written last. Of its parts
    with the same lines, one counts. What is asked of the lines has one row per file,
    so it is sent to them: sorted by file, all lines of a large file would meet in one task.
    """
    parts = read_batches(spark, f"{table_path}_deliveries")
    begun = parts.groupBy("file_name", "delivery").agg(F.min("written_at").alias("written_at"))
    newest = begun.groupBy("file_name").agg(F.max_by("delivery", F.struct("written_at", "delivery")).alias("delivery"))
    whole = parts.groupBy("delivery", "part").agg(F.sum("lines").alias("lines"), F.sum("hashes").alias("hashes"))
    different = whole.groupBy("delivery", "lines", "hashes").agg(F.min("part").alias("part"))
    rows = semi_join(read_batches(spark, path), F.broadcast(newest), ["file_name", "delivery"])
    return semi_join(rows, F.broadcast(different.select("part")), ["part"]).drop("delivery", "part")


def daily_revenue(spark: SparkSession, revenue_path: str, table_path: str) -> DataFrame:
    """``day, country, revenue, lines`` over the newest delivery of every file."""
    return current_lines(spark, revenue_path, table_path).groupBy("day", "country").agg(
        F.sum("revenue").cast("decimal(29,3)").alias("revenue"), F.sum("lines").alias("lines")
    )
