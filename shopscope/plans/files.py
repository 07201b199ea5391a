"""File-level jobs: source checks, landing zip deliveries, merging daily purchase files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.conform import PURCHASE_COLUMNS, PURCHASES, typed_columns
from shopscope.operators import archives as arc
from shopscope.operators import purchases as purchase_ops
from shopscope.session import checkpointed, work_path
from shopscope.sources import deliveries
from shopscope.sources.tables import SOURCE_COLUMNS, read_table, table_path, tables_tag


# validate_sources

def validate_sources(spark: SparkSession, paths: dict[str, str],
                     expected: dict[str, list[str]] = SOURCE_COLUMNS) -> DataFrame:
    """One row per source: present, row count, missing expected columns, ok.

    Reading a schema is metadata work on the driver; the row counts run as one
    Spark job (a union of per-source counts).
    """
    parts = []
    for name, path in paths.items():
        try:
            df = spark.read.parquet(path)
            columns = df.columns
        except Exception:
            df = None
        want = expected.get(name, [])
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, False, None, sorted(want))],
                "source string, present boolean, rows bigint, missing_columns array<string>",
            ))
            continue
        missing = sorted(set(want) - set(columns))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.lit(True).alias("present"), "rows",
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "ok", F.col("present") & F.coalesce(F.col("rows") > 0, F.lit(False)) & (F.size("missing_columns") == 0)
    )


def _validate_sources_sql(expected: dict[str, list[str]]) -> str:
    pairs = ", ".join(f"('{t}', '{c}')" for t, cols in expected.items() for c in cols)
    counts = " UNION ALL ".join(f"SELECT '{t}' AS source, count(*) AS rows FROM {t}" for t in expected)
    return f"""
WITH expected(source, col) AS (VALUES {pairs}),
actual AS (SELECT table_name AS source, column_name AS col FROM information_schema.columns),
missing AS (
  SELECT e.source, list_sort(list(e.col) FILTER (WHERE a.col IS NULL)) AS missing_columns
  FROM expected e LEFT JOIN actual a ON a.source = e.source AND a.col = e.col
  GROUP BY e.source
), counts AS ({counts})
SELECT c.source, true AS present, c.rows, coalesce(m.missing_columns, []) AS missing_columns,
       c.rows > 0 AND len(coalesce(m.missing_columns, [])) = 0 AS ok
FROM counts c LEFT JOIN missing m USING (source)
"""


# Reference SQL (DuckDB dialect, with each source registered as a view) stating what
# ``validate_sources`` returns for sources that are present.
VALIDATE_SOURCES_SQL = _validate_sources_sql(SOURCE_COLUMNS)


def require_sources(checks: DataFrame) -> None:
    """Stop dependent loads when any source check failed."""
    bad = [r["source"] for r in checks.filter(~F.col("ok")).select("source").collect()]
    if bad:
        raise RuntimeError(f"source checks failed for {bad}; no load was started")


def validate_sources_dataset(spark: SparkSession, root: str) -> DataFrame:
    return validate_sources(spark, {name: table_path(root, name) for name in SOURCE_COLUMNS})


# land_raw_files

def land_raw_files(spark: SparkSession, archives: DataFrame, out_root: str) -> DataFrame:
    """Unpack each archive and land its single CSV member below ``out_root``.

    A member lands unchanged, header first, in ``dataset=<name>/batch=<archive
    name>-<hash of its path>``; all archives are written in one job. Rerunning replaces exactly the
    files of the archives being landed. Returns the per-archive report (status and
    record count); archives that cannot be landed appear there with their status.
    """
    unpacked = checkpointed(arc.unpack_archives(archives))
    lines = arc.member_lines(unpacked).select("dataset", arc.archive_batch().alias("batch"), "line", "value")
    # an archive lies in one partition, so its lines end up in one file, in order
    (lines.sortWithinPartitions("dataset", "batch", "line").drop("line").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "batch").text(out_root))
    return arc.land_report(unpacked)


def land_manifest(spark: SparkSession, manifest: DataFrame, archives: DataFrame, out_root: str) -> DataFrame:
    """Land the archives of a manifest under its target names: ``data/<name>`` below ``out_root``.

    ``manifest`` has ``url, name, position`` and is taken in order of ``position``
    (unique): of the entries for one name that can be landed, the last one stays. An
    entry that cannot, or whose file is missing, changes nothing. Only contents that
    stay are written, one write for each target name. Returns ``url, name, status,
    records`` and ``current``: whether the file of that name holds this entry's content.
    """
    listed = archives.join(manifest.select(F.col("url").alias("path")).distinct(), "path", "left_semi")
    unpacked = checkpointed(arc.unpack_archives(listed))
    found = arc.land_report(unpacked).select(F.col("path").alias("url"), "status", "records")
    entries = checkpointed(manifest.select("url", "name", "position").join(found, "url", "left"))
    last = entries.filter("status = 'landed'").groupBy("name").agg(F.max(F.struct("position", "url")).alias("last"))
    lines = arc.member_lines(unpacked)
    for row in last.collect():  # target names, as many as there are files to land
        # an archive lies in one partition, so its lines end up in one file, in order
        (lines.filter(F.col("path") == row.last.url).sortWithinPartitions("line").select("value")
         .write.mode("overwrite").text(f"{out_root}/data/{row.name}"))
    current = F.coalesce(F.col("position") == F.col("last.position"), F.lit(False))
    return entries.join(last, "name", "left").select(
        "url", "name", F.coalesce("status", F.lit("not_found")).alias("status"), "records", current.alias("current"))


def land_raw_files_dataset(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "landed", tables_tag(spark, root, "archives"))
    return land_raw_files(spark, read_table(spark, root, "archives", spread=False), out)


def scan_zip_purchases(archives: DataFrame) -> DataFrame:
    """Purchase CSV records of landable archives in ``/user_purchase/`` folders, as text."""
    chosen = archives.filter(F.col("path").contains("/user_purchase/"))
    recs = arc.records_as_columns(arc.unpack_archives(chosen), PURCHASE_COLUMNS)
    return recs.select("path", "line", *PURCHASE_COLUMNS)


def scan_zip_purchases_dataset(spark: SparkSession, root: str) -> DataFrame:
    return scan_zip_purchases(read_table(spark, root, "archives", spread=False))


# upsert_purchase_files

def upsert_purchase_files(spark: SparkSession, raw: DataFrame, table_root: str) -> DataFrame:
    """Merge daily purchase files into a typed table partitioned by ``file_name``.

    Applying a file replaces the table's rows of that file with its accepted
    lines and its quarantine with its rejected lines (dynamic partition
    overwrite touches only the partitions of the files being applied). A log
    records the current delivery (content fingerprint) of every file: a
    restarted run skips files whose current delivery has the same content, and
    a file delivered again with new content supersedes its earlier lines, also
    where the new delivery has none for a table.
    """
    table, quarantine, log_path = (f"{table_root}/{x}" for x in ("table", "quarantine", "applied"))
    pending = checkpointed(
        deliveries.pending_deliveries(spark, deliveries.file_fingerprints(raw, purchase_ops.RAW_COLUMNS), log_path)
    )
    if not pending.isEmpty():
        tagged = raw.join(pending.select("file_name", F.col("fingerprint").alias("delivery")), "file_name")
        conformed = checkpointed(purchase_ops.conform_purchases(tagged))
        accepted = conformed.filter(F.col("reason").isNull()).select(
            *typed_columns(PURCHASES), "file_name", "delivery"
        )
        rejected = conformed.filter(F.col("reason").isNotNull()).select(
            *purchase_ops.RAW_COLUMNS, "reason", "delivery"
        )
        deliveries.write_delivery(accepted, table)
        deliveries.write_delivery(rejected, quarantine)
        deliveries.record_deliveries(pending, log_path)
    schema = purchase_ops.accepted_purchases(raw, with_file_name=True).schema.add("delivery", "string")
    out = deliveries.read_current(spark, table, log_path, schema)
    return out.select("file_name", *PURCHASE_COLUMNS)


def upsert_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Rejected lines of the current deliveries, with their reason."""
    return deliveries.read_current(spark, f"{table_root}/quarantine", f"{table_root}/applied")


def upsert_purchase_files_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "purchase_files", tables_tag(spark, root, "user_purchase"))
    return upsert_purchase_files(spark, read_table(spark, root, "user_purchase"), base)
