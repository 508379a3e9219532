"""Parts of a table are replaced as wholes, whatever happens to the job that writes them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.sources.snapshots import NeverWritten, PartedTable

SCHEMA = T.StructType().add("n", "long").add("date", "string")


def _write(table, version, rows):
    table.spark.createDataFrame(rows, SCHEMA).write.partitionBy("date").parquet(table.folder(version))


def _rows(table, parts=None):
    return sorted(map(tuple, table.read(SCHEMA, parts).collect()))


def test_a_stop_before_the_end_changes_nothing(spark, scratch):
    table = PartedTable(spark, f"{scratch}/numbers")
    with pytest.raises(NeverWritten):
        table.read(SCHEMA, ["a"])
    assert _rows(table) == []
    first = table.new_version()
    _write(table, first, [(1, "a"), (2, "a"), (3, "b")])
    assert _rows(table) == []  # written whole, but not yet current
    table.publish(first, ["a", "b", "empty"])
    assert _rows(table) == [(1, "a"), (2, "a"), (3, "b")] and _rows(table, ["empty"]) == []

    def stop(n):
        if n > 5:
            raise RuntimeError("stopped")
        return n
    half = table.new_version()
    with pytest.raises(Exception, match="stopped"):
        spark.range(10).select(F.udf(stop, "long")("id").alias("n"), F.lit("a").alias("date")).write.partitionBy(
            "date").parquet(table.folder(half))
    assert _rows(table, ["a"]) == [(1, "a"), (2, "a")]

    earlier = table.read(SCHEMA, ["a"])
    second = table.new_version()
    _write(table, second, [(9, "a"), (8, "b")])
    table.publish(second, ["a"])
    assert _rows(table) == [(3, "b"), (9, "a")]
    assert earlier.count() == 2  # a query that began before still sees what it began with
    assert table.current() == {"a": second, "b": first, "empty": first}


def test_other_parts_are_not_read(spark, scratch):
    table = PartedTable(spark, f"{scratch}/numbers")
    version = table.new_version()
    _write(table, version, [(i, f"d{i}") for i in range(6)])
    table.publish(version, [f"d{i}" for i in range(6)])
    found = table.read(SCHEMA, ["d4"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert found.select("_metadata.file_path").distinct().count() == 1
