"""Which fields JSON documents hold, found in the documents themselves.

No schema is given or inferred: every value of every document is visited, to
any depth, so fields that appear, vanish or change their type show up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Object(list):
    """Name and value of every field, repeated names included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Numbers are told apart by how they are written and never converted.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=lambda _: 0, parse_float=lambda _: 0.5,
                            parse_constant=_no_constant)
_TYPES = {_Object: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean",
          type(None): "null"}


def fields_of(body: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value in ``body``; text that is not one JSON value is 'unparsable'.

    The same goes for values nested deeper than Python's parser can follow,
    some thousand levels.
    """
    try:
        open_ = [("$", _DECODER.decode(body))]
    except (ValueError, RecursionError):
        return {("$", "unparsable")}
    found = set()
    while open_:
        path, value = open_.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, _Object):
            open_ += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "json_type", "n_documents", "first_date", "last_date"]

    def result(seen: dict) -> pa.RecordBatch:
        rows = [(path.encode("utf-8", "replace").decode(), kind, *figures) for (path, kind), figures in seen.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 2 + [pa.int64()] + [pa.string()] * 2)], names=names)

    seen: dict[tuple[str, str], list] = {}
    for batch in batches:
        for date, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for field in fields_of(body or ""):
                figures = seen.setdefault(field, [0, date, date])
                figures[0] += 1
                figures[1], figures[2] = min(figures[1], date), max(figures[2], date)
        if len(seen) > 100_000:  # names can be data, such as ids
            yield result(seen)
            seen = {}
    if seen:
        yield result(seen)


def field_inventory(docs: DataFrame) -> DataFrame:
    """Every field of the bodies with its JSON types, number of documents and first and last date.

    ``docs`` has ``date`` (text) and ``body``.  A path starts at ``$``, adds
    ``.name`` for a field and ``[]`` for any element of an array.  Types are
    'object', 'array', 'string', 'integer' (written without fraction or
    exponent), 'decimal', 'boolean', 'null' and, at ``$``, 'unparsable'.  Tasks
    count their own documents, so only fields are shuffled.
    """
    counted = docs.select("date", "body").mapInArrow(
        _count_fields, "path string, json_type string, n_documents long, first_date string, last_date string")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n_documents").alias("n_documents"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
