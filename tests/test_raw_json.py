"""The raw JSON encoding round-trips to the ingest documents."""

import os

from pyspark.sql import functions as F

from sensorlake.plans import daily


def test_nulls_are_written_and_unknown_fields_kept(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    bodies = daily.raw_json_encode(spark, tables).select("body")
    assert bodies.where(F.col("body").contains('"value":null')).limit(1).count() == 1
    # station records carry unknown properties as JSON text; they land in properties
    assert bodies.where(F.get_json_object("body", "$.properties.network").isNotNull()
                        ).limit(1).count() == 1
