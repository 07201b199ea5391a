"""Field extraction from the XML activity log of a review.

A log document looks like ``<root><log><logDate>…</logDate><device>…</device>
…</log></root>``. A field's value is the text of the first element with that
name that is a child of a ``log`` element directly under the root: the text
before its first child element, entities and CDATA decoded, spaces kept, NULL
when the element is missing or the text is empty.

Why Python here: Spark's ``xpath_*`` functions abort the whole job on the first
document that is not well-formed, and ``from_xml`` matches names without regard
to case, returns a child element's markup as text and lets some malformed
documents through. Neither gives these rules, so the parse runs as an
Arrow-batched pandas UDF: one C-accelerated parse per document, all six fields
from that one parse, and a well-formedness flag instead of an exception.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_FIELDS = ("logDate", "device", "location", "os", "ipAddress", "phoneNumber")


def _first_text(root, path: str):
    el = root.find(path)
    if el is None or not el.text:
        return None
    return el.text


def extract_fields(doc: str | None, fields: Sequence[str], any_namespace: bool) -> tuple:
    """(well_formed, value per field) for one document."""
    import xml.etree.ElementTree as ET

    if doc is None:
        return (False,) + (None,) * len(fields)
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return (False,) + (None,) * len(fields)
    prefix = "{*}log/{*}" if any_namespace else "log/"
    return (True,) + tuple(_first_text(root, prefix + f) for f in fields)


def _schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField("well_formed", T.BooleanType())]
                        + [T.StructField(f, T.StringType()) for f in fields])


def log_fields(doc: Column | str, fields: Sequence[str] = LOG_FIELDS, any_namespace: bool = False) -> Column:
    """Struct ``(well_formed, <field>...)`` parsed from an XML log column.

    With ``any_namespace`` false, elements in a namespace (a default namespace on
    the root) do not match, so such documents give NULL fields; with it true the
    namespace is ignored.
    """
    fields = tuple(fields)
    schema = _schema(fields)

    @F.pandas_udf(schema)
    def parse(docs: pd.Series) -> pd.DataFrame:
        rows = [extract_fields(d, fields, any_namespace) for d in docs]
        return pd.DataFrame(rows, columns=schema.fieldNames())

    return parse(F.col(doc) if isinstance(doc, str) else doc)


def xml_first_text(doc: Column | str, tag: str) -> Column:
    """One field by the first-match rule; namespaces ignored; NULL for bad documents."""
    return log_fields(doc, (tag,), any_namespace=True)[tag]
