"""Text helpers for labels and ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(labels: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalization; this Arrow-batched helper only
    # composes accents, everything else stays in JVM expressions.
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normal_label(label: Column) -> Column:
    """Unicode NFC, lower case, trimmed, inner runs of white space made one space."""
    lowered = F.lower(_nfc(label))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def id_as_long(text: Column) -> Column:
    """A text id as BIGINT after trimming spaces; null when it is not a whole number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def long_as_text(value: Column) -> Column:
    """A BIGINT id as decimal digits, the form ids take inside records."""
    return value.cast("string")
