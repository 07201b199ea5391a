"""Typing raw text columns by a declaration of names, types and formats.

A table is declared as a list of ``Field``; ``conform`` turns raw rows into typed
ones and names the first column that does not convert. Every raw value is trimmed
of outer spaces and empty text becomes NULL, unless a field is ``verbatim``. A row
is accepted when each non-NULL value converts:

=================  ==============================================================
type               accepted text
=================  ==============================================================
string             any
varchar(n)         at most n characters
int, bigint        a whole number in range: with a sign if ``signed``, with a
                   fraction of zeros if ``zero_fraction`` (``1000019.0``)
decimal(p,s)       a plain decimal, rounded half up once to s places, that fits
date, timestamp    text in one of ``formats`` that is a real calendar day and
                   time. ``M`` stands for one or two digits, ``MM`` for exactly
                   two; a date takes only the day of a format with a time
=================  ==============================================================

All checks are built-in expressions, evaluated in one pass over the rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A typed column: its name, its SQL type, and how the raw text is written."""

    name: str
    type: str
    source: str | None = None  # the raw column, if it has another name
    formats: tuple[str, ...] = ()
    signed: bool = True
    zero_fraction: bool = False
    verbatim: bool = False

    @property
    def raw(self) -> str:
        return self.source or self.name


PURCHASES = (
    Field("invoice_number", "varchar(10)"),
    Field("stock_code", "varchar(20)"),
    Field("detail", "varchar(1000)"),
    Field("quantity", "int"),
    Field("invoice_date", "timestamp_ntz", formats=("M/d/yyyy H:mm",)),
    Field("unit_price", "decimal(8,3)"),
    Field("customer_id", "int", zero_fraction=True),
    Field("country", "varchar(20)"),
)

REVIEWS = (
    Field("customer_id", "int", source="cid", zero_fraction=True),
    Field("id_review", "bigint", signed=False),
    Field("review_str", "string", verbatim=True),
)

ACTIVITY_LOGS = (
    Field("id_review", "bigint", signed=False),
    Field("log_date", "date", source="logDate",
          formats=("yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yyyy", "yyyy-MM-dd'T'HH:mm:ss")),
    Field("device", "string"),
    Field("location", "string"),
    Field("os", "string"),
    Field("ip_address", "string", source="ipAddress"),
    Field("phone_number", "string", source="phoneNumber"),
)

PURCHASE_COLUMNS = [f.name for f in PURCHASES]


def clean_text(c: Column | str) -> Column:
    """Trim outer spaces; empty text becomes NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t != "", t)


def parse_whole(s: Column, field: Field) -> Column:
    sign = "[+-]?" if field.signed else ""
    if not field.zero_fraction:
        return F.when(s.rlike(rf"^{sign}[0-9]+\z"), s.try_cast(field.type))
    whole = F.regexp_replace(s, r"\.0*$", "")
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast(field.type)).otherwise(whole.try_cast(field.type))
    return F.when(s.rlike(rf"^{sign}([0-9]+(\.0*)?|\.0+)\z"), value)


def parse_decimal(s: Column, field: Field) -> Column:
    """Only the first digit that falls away decides how a number is rounded half up, so
    the digits after it are cut, and the number is rounded once."""
    precision, scale = map(int, re.findall(r"\d+", field.type))
    short = rf"^[+-]?[0-9]{{0,{17 - scale}}}(\.[0-9]{{0,{scale + 1}}})?\z"  # fits a long
    cut = F.regexp_replace(s, rf"(\.[0-9]{{{scale + 1}}})[0-9]+\z", "$1")
    value = F.when(s.rlike(short), F.round(s.try_cast(f"decimal(18,{scale + 1})"), scale)).otherwise(
        F.round(cut.try_cast(f"decimal(38,{scale + 1})"), scale))
    plain = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(plain & (F.abs(value) < 10 ** (precision - scale)), value.cast(field.type))


def format_pattern(layout: str) -> str:
    """The texts that a date format stands for, by their digits: ``d/MM`` is ``[0-9]{1,2}/[0-9]{2}``."""
    def digits(found: re.Match) -> str:
        if found[1] is not None:
            return re.escape(found[1])
        return "[0-9]{1,2}" if len(found[0]) == 1 else f"[0-9]{{{len(found[0])}}}"

    return "^" + re.sub(r"'([^']*)'|([A-Za-z])\2*", digits, layout) + r"\z"


def parse_moment(s: Column, field: Field) -> Column:
    """The time read by the first format that fits.

    ``try_to_timestamp`` checks the calendar; the value itself is parsed as a
    time-zone-free timestamp, so it never depends on the session time zone.
    """
    read = [F.when(s.rlike(format_pattern(layout)) & F.try_to_timestamp(s, F.lit(layout)).isNotNull(),
                   F.to_timestamp_ntz(s, F.lit(layout))) for layout in field.formats]
    return F.coalesce(*read).cast(field.type)


def parse(s: Column, field: Field) -> Column:
    if field.type in ("int", "bigint"):
        return parse_whole(s, field)
    if field.type.startswith("decimal"):
        return parse_decimal(s, field)
    if field.formats:
        return parse_moment(s, field)
    if field.type.startswith("varchar"):
        return F.when(F.length(s) <= int(field.type[8:-1]), s)
    return s


def conform(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``t_<column>`` typed values and ``reason``: the first raw column that fails, NULL if the row is accepted.

    Three stacked projections: trimmed text, typed values, then the reason.
    Each level reads the level below as columns it references several times, so
    Catalyst keeps the levels apart and every trim and parse runs once per row.
    """
    trimmed = raw.withColumns({f"s_{f.name}": F.col(f.raw) if f.verbatim else clean_text(f.raw) for f in fields})
    typed = trimmed.withColumns({f"t_{f.name}": parse(F.col(f"s_{f.name}"), f) for f in fields})
    failures = [F.when(F.col(f"s_{f.name}").isNotNull() & F.col(f"t_{f.name}").isNull(), F.lit(f.raw)) for f in fields]
    reason = F.get(F.array_compact(F.array(*failures)), 0)
    return typed.withColumn("reason", reason).drop(*[f"s_{f.name}" for f in fields])


def typed_columns(fields: Sequence[Field]) -> list[Column]:
    """The typed values of a conformed row under their own names."""
    return [F.col(f"t_{f.name}").alias(f.name) for f in fields]


def keep_rows(condition: Column, columns: list[Column]) -> Column:
    """A generator column that emits ``struct(columns)`` when ``condition`` holds, else nothing.

    Used with ``select(keep_rows(...))`` instead of ``filter``: a filter on a
    computed column is pushed below the projection and recomputes the typing,
    while the generator reads the already-computed columns once.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))
