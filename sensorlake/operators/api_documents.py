"""Raw documents from the API's JSON replies, with every field the API sent.

Replies are rows ``(kind, target_id, page, body, fetched_at)``: the station list
(kind 'list'), station records ('station', in pages) and sample replies
('series').  Only the fields that steer the ingest are looked up by name.
Everything else is carried as ``VARIANT`` values, which keep JSON types, nulls
and nesting, so a field the API adds tomorrow reaches the raw layer untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.keys import raw_object_key
from sensorlake.functions.text import id_as_long
from sensorlake.functions.time import window_bounds
from sensorlake.operators.common import latest_by, to_date

_FAILFAST = {"mode": "FAILFAST"}
_FIELDS = "map<string,variant>"


def _latest(replies: DataFrame, kind: str) -> DataFrame:
    return latest_by(replies.where(F.col("kind") == kind), ["target_id", "page"], ["fetched_at"])


def _without(fields: Column, *names: str) -> Column:
    return F.map_filter(fields, lambda name, _: ~name.isin(*names))


def listed_stations(replies: DataFrame) -> DataFrame:
    """Entries of the station list in its order: ``(list_pos, station)``."""
    entries = F.from_json("body", "array<struct<properties:struct<id:string>>>", _FAILFAST)
    return _latest(replies, "list").select(F.posexplode(entries).alias("list_pos", "entry")).select(
        "list_pos", F.col("entry.properties.id").alias("station"))


def record_entries(replies: DataFrame) -> DataFrame:
    """One row per series of each station record, in page order, then in the record's own.

    ``record`` and ``properties`` are the record's fields without the series,
    ``entry`` the fields of this one.
    """
    records = _latest(replies, "station").select(
        F.col("target_id").alias("station"), "page", F.from_json("body", _FIELDS, _FAILFAST).alias("record"),
        # Objects inside VARIANT values are sorted by name; a map read from the text keeps its order.
        F.from_json("body", f"struct<properties:struct<timeseries:{_FIELDS}>>", _FAILFAST).alias("ordered"))
    return records.select(
        "station", "page", _without(F.col("record"), "properties").alias("record"),
        _without(F.col("record")["properties"].cast(_FIELDS), "timeseries", "date").alias("properties"),
        F.posexplode("ordered.properties.timeseries").alias("pos", "series_id", "_entry")).withColumn(
        "entry", F.col("_entry").cast(_FIELDS)).drop("_entry")


def _text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def walked_series(replies: DataFrame, run_date: str) -> DataFrame:
    """Every series the ingest of ``run_date`` walks, with its samples.

    ``answered`` is false where the reply is missing or holds no values.
    """
    day = to_date(run_date)
    low, high = window_bounds(day)
    data = _latest(replies, "series").select(
        id_as_long(F.col("target_id")).alias("_sid"),
        F.from_json("body", "struct<values:array<variant>>", _FAILFAST)["values"].alias("samples"))
    inside = F.filter("samples", lambda s: F.try_variant_get(s, "$.timestamp", "bigint").between(low, high))
    return listed_stations(replies).join(record_entries(replies), "station").withColumns({
        "_sid": id_as_long(F.col("series_id")),
        "doc_key": raw_object_key(F.lit(run_date), _text(F.col("entry")["feature"], "$.id"),
                                  _text(F.col("entry")["category"], "$.id")),
    }).join(data, "_sid", "left").select(
        "list_pos", "page", "pos", "series_id", "doc_key", "record", "properties", "entry",
        F.col("samples").isNotNull().alias("answered"), inside.alias("samples"))


def documents(walked: DataFrame, run_date: str) -> DataFrame:
    """The document of the last walked series of each key: ``(doc_key, series_id, body, line, date)``.

    ``body`` is the station's record with the run date and, as its timeseries,
    that series with its samples.  ``line`` is the raw layer's line.
    """
    last = latest_by(walked, ["doc_key"], ["list_pos", "page", "pos"])
    series = F.map_concat(_without(F.col("entry"), "values"),
                          F.create_map(F.lit("values"), F.to_variant_object("samples")))
    properties = F.map_concat("properties", F.create_map(
        F.lit("date"), F.lit(run_date).cast("variant"), F.lit("timeseries"), F.to_variant_object(series)))
    record = F.map_concat("record", F.create_map(F.lit("properties"), F.to_variant_object(properties)))
    head = F.to_json(F.struct("doc_key", "series_id"), {"ignoreNullFields": "false"})
    return last.select("doc_key", "series_id", F.to_json(F.to_variant_object(record)).alias("body"),
                       head.alias("_head")).select(
        "doc_key", "series_id", "body", F.lit(run_date).alias("date"),
        F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"body":'), "body", F.lit("}")).alias("line"))


def body_of_line(line: Column) -> Column:
    """The document in a line of the raw layer, as it was written.

    A quote inside JSON text is escaped, so the first ``,"body":`` is the field.
    """
    return F.regexp_extract(line, r'(?s),"body":(.*)\}$', 1)
