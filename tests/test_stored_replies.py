"""Reports over stored replies equal those over the API table, without shuffling replies."""

from sensorlake.operators.replies import latest_replies
from sensorlake.plans import reports
from sensorlake.sources.tables import ApiTables, open_latest_replies, store_latest_replies
from tests.compare import same_rows


def test_reports_on_stored_replies(spark, data_dir, scratch):
    tables = ApiTables(spark, f"{data_dir}/sf0.01")
    name = "latest_" + scratch.rsplit("-", 1)[1].lower()
    stored = store_latest_replies(tables, name, f"{scratch}/replies", buckets=4)
    again = open_latest_replies(tables, f"{name}_again", f"{scratch}/replies", 4)
    plain = latest_replies(tables.series_fetches).collect()
    for opened in (stored, again):
        found = latest_replies(opened.series_fetches)
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        assert same_rows(found.collect(), plain)
    for report in (reports.series_completeness_daily, reports.latest_value_per_series, reports.series_values_join):
        assert same_rows(report(spark, stored).collect(), report(spark, tables.root).collect())
