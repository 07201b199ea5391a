"""Folders that count only once they are complete.

A job that writes several tables, or adds to stored ones, gives each run a folder of
its own, ``version=0``, ``version=1``, ..., and marks it last. Readers look at marked
folders only. A run that broke off leaves an unmarked one, which the next run writes
anew.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopscope.session import path_exists


def versions(spark: SparkSession, root: str) -> list[str]:
    """The complete versions below ``root``, oldest first."""
    found = []
    while path_exists(spark, f"{root}/version={len(found)}/complete/_SUCCESS"):
        found.append(f"{root}/version={len(found)}")
    return found


def new_version(spark: SparkSession, root: str) -> str:
    """The folder for the next version."""
    return f"{root}/version={len(versions(spark, root))}"


def complete_version(spark: SparkSession, version: str) -> None:
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{version}/complete")
