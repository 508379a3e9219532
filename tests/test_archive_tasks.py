"""Archive jobs deal documents out by their number, not by their compressed size."""

from sensorlake.plans import daily
from sensorlake.sources.tables import ApiTables


def test_a_task_takes_a_limited_number_of_documents(spark, scratch, monkeypatch):
    # made-up documents with one old version each
    rows = [(f"2024-02-{20 + i % 5}/{i}/5.json", 2 * i + v, v, "{}") for i in range(200) for v in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_key string, version_id long, at long, body string")
    docs.selectExpr("doc_key", "version_id", "timestamp_seconds(at) AS landed_at", "body").write.parquet(
        f"{scratch}/raw_documents.parquet")
    monkeypatch.setattr(daily, "DOCUMENTS", 40)
    found = daily._archive_in_order(ApiTables(spark, scratch))
    sizes = found.rdd.glom().map(len).collect()
    assert sum(sizes) == 200 and max(sizes) <= 40
    assert {r.version_id % 2 for r in found.collect()} == {1}
