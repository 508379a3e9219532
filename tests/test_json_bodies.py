"""What counts as one JSON body, and label white space."""

import json

from pyspark.sql import functions as F

from sensorlake.functions.text import normal_label


def test_unicode_blanks_in_labels(spark):
    row = spark.range(1).select(normal_label(F.lit(" Main　 Street ")).alias("x")).first()
    assert row.x == "main street"
