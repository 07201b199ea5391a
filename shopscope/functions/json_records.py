"""Pruning and flattening of API records whose keys vary record by record.

Records are JSON objects with nesting that differs by kind and by record, so no
fixed struct schema fits them; a struct would also lose the difference between
a missing key and a JSON null. Both helpers therefore work on the JSON text of
one record, as Arrow-batched pandas UDFs: small per-record functions, while
Spark does the reading, grouping and writing.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pruning rules by kind: parent key -> the child key kept as top-level ``parent_child``.
PRUNE_RULES = {
    "commits": {"author": "id", "committer": "id"},
    "issues": {"labels": None},
    "issue_comments": {"user": "id"},
    "commit_comments": {"user": "id"},
    "repositories": {"owner": "id"},
    "pull_requests": {"assignee": "id", "milestone": "id", "user": "id", "head": "label", "base": "label"},
}


class KeyCollision(ValueError):
    """Two nested paths flatten to the same key."""


def prune_record(record: dict, kind: str) -> dict:
    """Apply the kind's rules: keep ``parent_child`` for a present child, drop the parent
    unless it is JSON null; a missing parent changes nothing."""
    out = dict(record)
    for parent, child in PRUNE_RULES.get(kind, {}).items():
        if parent not in out:
            continue
        value = out[parent]
        if value is None:
            continue
        if child is not None and isinstance(value, dict) and child in value:
            out[f"{parent}_{child}"] = value[child]
        del out[parent]
    return out


def flatten_record(record: dict, sep: str = "_") -> dict:
    """One key per leaf: object keys and array indexes joined with ``sep``.

    Leaves are scalars, nulls, empty objects and empty arrays. Raises
    ``KeyCollision`` when two paths give the same key.
    """
    flat: dict = {}
    left = list(record.items())[::-1]  # a list instead of recursion: records may be nested deeply
    while left:
        path, value = left.pop()
        if value and isinstance(value, (dict, list)):
            inner = value.items() if isinstance(value, dict) else enumerate(value)
            left += [(f"{path}{sep}{k}", v) for k, v in inner][::-1]
        elif path in flat:
            raise KeyCollision(path)
        else:
            flat[path] = value
    return flat


class Written(str):
    """JSON text that is kept as it was written, such as a number of any length."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    """Made where it is needed: it cannot be sent to executors."""
    return json.JSONDecoder(parse_int=Written, parse_float=Written, parse_constant=_no_constant)


SPACE = re.compile(r"[ \t\n\r]*")


def json_parts(text: str) -> list[tuple[str | None, Written]] | None:
    """Elements of a JSON array, or members of an object with their keys, as they are written.

    None for any other text, and for text nested more than some ten thousand deep.
    """
    skip, read = lambda at: SPACE.match(text, at).end(), _decoder().raw_decode
    at = skip(0)
    close = {"[": "]", "{": "}"}.get(text[at: at + 1])
    if close is None:
        return None
    parts, at = [], skip(at + 1)
    more = text[at: at + 1] != close
    try:
        while more:
            key = None
            if close == "}":
                key, at = read(text, at)
                at = skip(at)
                if not isinstance(key, str) or isinstance(key, Written) or text[at: at + 1] != ":":
                    return None
                at = skip(at + 1)
            _, end = read(text, at)
            parts.append((key, Written(text[at:end])))
            at = skip(end)
            more = text[at: at + 1] == ","
            at = skip(at + 1) if more else at
    except (ValueError, RecursionError):
        return None
    return parts if text[at: at + 1] == close and skip(at + 1) == len(text) else None


def _members(text: str) -> dict | None:
    parts = json_parts(text) if text.lstrip(" \t\n\r").startswith("{") else None
    return None if parts is None else {k: None if v == "null" else v for k, v in parts}


def _to_text(record: dict) -> str:
    return "{" + ",".join(f"{json.dumps(k)}:{v if isinstance(v, Written) else json.dumps(v)}" for k, v in record.items()) + "}"


def transform_record(text: str | None, kind: str | None, prune: bool, flatten: bool) -> str | None:
    """JSON text in, JSON text out; NULL for text that is not an object or that collides.

    Numbers keep their spelling, and text outside ASCII is written as escapes, so
    that half of a surrogate pair passes unharmed.
    """
    record = None if text is None else _members(text)
    if record is None:
        return None
    if flatten:
        record = _decoder().decode(text)
    elif prune:
        for parent in PRUNE_RULES.get(kind or "", {}):
            if record.get(parent) is not None:
                record[parent] = _members(record[parent]) or record[parent]
    if prune:
        record = prune_record(record, kind or "")
    if flatten:
        try:
            record = flatten_record(record)
        except KeyCollision:
            return None
    return _to_text(record)


def array_elements(body: Column | str) -> Column:
    """The elements of a JSON array as texts, unchanged; NULL for text that is no array."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def elements(texts: pd.Series) -> pd.Series:
        arrays = [json_parts(t) if t is not None and t.lstrip(" \t\n\r").startswith("[") else None for t in texts]
        return pd.Series([None if a is None else [e for _, e in a] for a in arrays], dtype=object)

    return elements(body)


def reshape_records(record: Column | str, kind: Column | str, prune: bool, flatten: bool) -> Column:
    """Column of pruned and/or flattened record texts."""

    @F.pandas_udf(T.StringType())
    def reshape(texts: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series([transform_record(t, k, prune, flatten) for t, k in zip(texts, kinds)], dtype=object)

    col = F.col(record) if isinstance(record, str) else record
    kcol = F.col(kind) if isinstance(kind, str) else kind
    return reshape(col, kcol)
