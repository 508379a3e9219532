"""Fields found in documents against a plain recursive walk, and odd JSON."""

import json
from collections import defaultdict

from sensorlake.operators.inventory import field_inventory, fields_of
from sensorlake.plans import daily


def plain_walk(value, path="$"):
    kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str)
            else "integer" if isinstance(value, int) else "decimal" if isinstance(value, float)
            else "object" if isinstance(value, dict) else "array")
    found = {(path, kind)}
    for name, inner in (value.items() if kind == "object" else []):
        found |= plain_walk(inner, f"{path}.{name}")
    for inner in (value if kind == "array" else []):
        found |= plain_walk(inner, f"{path}[]")
    return found


def test_archive_inventory_equals_a_plain_walk(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    want = defaultdict(list)
    for row in spark.read.parquet(f"{tables}/raw_documents.parquet").collect():
        try:
            found = plain_walk(json.loads(row.body))
        except ValueError:
            found = {("$", "unparsable")}
        for field in found:
            want[field].append(row.doc_key[:10])
    got = daily.raw_field_inventory(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted((*f, len(d), min(d), max(d)) for f, d in want.items())
    assert len(got) > 30


def test_odd_json():
    # made-up bodies, some deliberately broken
    assert fields_of('{"a":1,"a":"x","a":{"b":null},"A ":[]}') == {
        ("$", "object"), ("$.a", "integer"), ("$.a", "string"), ("$.a", "object"), ("$.a.b", "null"), ("$.A ", "array")}
    assert fields_of("\n[1e3, -0, 1.0, [true], {}]\n") == {
        ("$", "array"), ("$[]", "decimal"), ("$[]", "integer"), ("$[]", "array"), ("$[][]", "boolean"), ("$[]", "object")}
    assert fields_of("12345678901234567890" * 500) == {("$", "integer")}
    for broken in ("", " ", '{"a":', '{"a":1} x', '{"a":1}{"a":2}', "[NaN]", "{'a':1}", "[1,]"):
        assert fields_of(broken) == {("$", "unparsable")}, broken


def test_names_that_are_data_and_empty_tables(spark):
    rows = [("2024-01-02", f'{{"k{i % 7}":1}}') for i in range(50)] + [("2024-01-01", '{"\\ud800":1}'), ("2024-01-03", None)]
    docs = spark.createDataFrame(rows, "date string, body string").repartition(4)
    got = {r.path: (r.n_documents, r.first_date, r.last_date) for r in field_inventory(docs).where("json_type <> 'unparsable'").collect()}
    assert got["$"] == (51, "2024-01-01", "2024-01-02") and got["$.k1"] == (7, "2024-01-02", "2024-01-02")
    assert field_inventory(docs.limit(0)).count() == 0
