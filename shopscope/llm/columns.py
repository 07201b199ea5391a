"""Tables that bring columns of their own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pass_through(docs: DataFrame, needed: set[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` returns, with the columns of ``docs`` as they were.

    ``choose`` reads the ``needed`` columns. All others bear neutral names meanwhile, so
    that none of them can clash with a column that ``choose`` makes.
    """
    names = [c if c in needed else f"own_column_{i}" for i, c in enumerate(docs.columns)]
    return choose(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def stored_order(docs: DataFrame) -> list[Column]:
    """The place of each row in the files that ``docs`` is read from; nothing if it does not come straight from files."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*place).schema
    except AnalysisException:
        return []
    return place
