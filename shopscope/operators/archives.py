"""Zip archives of CSV deliveries, as a binary file listing gives them.

A good archive holds one CSV member ``<dataset>.csv`` with a header. Archives
are independent, so each one is unpacked inside one task (an archive is read
whole, as Spark's ``binaryFile`` source gives it, which caps an archive at 2 GB;
work scales with the number of archives). The member is unpacked as a stream and
parsed with Python's csv module, which keeps quoted commas, doubled quotes, line
breaks and outer spaces; records leave the task in bounded Arrow batches. Text
that is not UTF-8 is read as Latin-1, which gives every byte a character.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 10_000

ARCHIVE_RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("line", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def _encoding(archive: zipfile.ZipFile, name: str) -> str:
    """The member's encoding; reading it to its end also checks its checksum."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    utf8 = True
    with archive.open(name) as member:
        while True:
            chunk = member.read(1 << 20)
            if utf8:
                try:
                    decoder.decode(chunk, final=not chunk)
                except UnicodeDecodeError:
                    utf8 = False
            if not chunk:
                return "utf-8-sig" if utf8 else "latin-1"


def _single_member(content: bytes):
    """(status, archive, member name, encoding); the last three only when it can be landed."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [i.filename for i in archive.infolist() if not i.is_dir()]
        if len(names) != 1:
            return "several_members" if names else "no_member", None, None, None
        return "landed", archive, names[0], _encoding(archive, names[0])
    except UNREADABLE:
        return "unreadable", None, None, None


def _unpack(batches):
    cols = [f.name for f in ARCHIVE_RECORD_SCHEMA.fields]
    csv.field_size_limit(2**62)  # a long field is no reason to reject an archive
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            status, archive, member, encoding = _single_member(bytes(content) if content is not None else b"")
            if status != "landed":
                yield pd.DataFrame([[path, None, status, None, None, None, None]], columns=cols)
                continue
            dataset = member.rsplit("/", 1)[-1]
            dataset = dataset[:-4] if dataset.lower().endswith(".csv") else dataset
            with archive, io.TextIOWrapper(archive.open(member), encoding=encoding, newline="") as text:
                reader = csv.reader(text)
                header = next(reader, [])
                records = (r for r in reader if r)
                count = 0
                while chunk := list(itertools.islice(records, BATCH_ROWS)):
                    rows = [[path, dataset, None, None, None, count + i, r] for i, r in enumerate(chunk, 1)]
                    yield pd.DataFrame(rows, columns=cols)
                    count += len(chunk)
            yield pd.DataFrame([[path, dataset, status, count, header, None, None]], columns=cols)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One status row per archive (``line`` NULL) and one row per CSV record.

    Archives are spread over tasks first, so large listings unpack in parallel.
    """
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = archives.select("path", "content").repartition(n, "path")
    return spread.mapInPandas(_unpack, ARCHIVE_RECORD_SCHEMA)


def land_report(unpacked: DataFrame) -> DataFrame:
    """``path, dataset, status, records`` per archive."""
    return unpacked.filter(F.col("line").isNull()).select("path", "dataset", "status", "records")


def member_lines(unpacked: DataFrame) -> DataFrame:
    """``path, dataset, line, value``: the members' records as CSV text, each header being line 0."""
    return unpacked.filter(F.col("line").isNotNull() | (F.col("status") == "landed")).select(
        "path", "dataset", F.coalesce("line", F.lit(0)).alias("line"), csv_line(F.coalesce("fields", "header")).alias("value"))


def csv_line(fields: str | Column) -> Column:
    """An array of field texts as one CSV record, every field quoted."""
    quoted = F.transform(fields, lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def archive_batch(path_col: str = "path"):
    """The batch name of an archive file: its file name without ``.zip``, and a hash of its
    whole path, which tells archives of the same name in different folders apart."""
    return F.concat_ws("-", F.regexp_extract(F.col(path_col), r"([^/]+?)(\.zip)?$", 1), F.substring(F.md5(path_col), 1, 16))


def records_as_columns(unpacked: DataFrame, columns: list[str]) -> DataFrame:
    """Records of landed archives with fields named by their header; missing names are NULL,
    empty fields NULL."""
    recs = unpacked.filter(F.col("line").isNotNull()).drop("header")
    headers = unpacked.filter(F.col("line").isNull() & (F.col("status") == "landed")).select("path", "header")
    joined = recs.join(headers, "path")

    def field(name: str):
        pos = F.array_position("header", name)
        value = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        return F.when(value != "", value).alias(name)

    return joined.select("path", "dataset", "line", *[field(c) for c in columns])
