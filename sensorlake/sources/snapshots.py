"""Tables that are replaced part by part, each part as a whole.

A part is all rows of one value, such as one run date.  New rows go to a
folder of their own, ``{path}/version=V/{by}=part/``, and count only once an
entry of the log ``{path}/log`` names that version for the part.  The entry is
one small file, written last, so a job that stops at any point leaves the old
part or the new one.  Queries that still read the old rows are not disturbed.

A version can also add to a part, which then consists of the rows it held and
the new ones, until a later version replaces them all.

Version folders that ``current`` does not name, left by replaced parts and by
jobs that stopped, are never read again; removing them is up to the storage's
retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "part string, version string, added boolean"


class NeverWritten(LookupError):
    """A part was asked for that no job has stored."""


@dataclass(frozen=True)
class PartedTable:
    """The table in folder ``path`` whose parts are the values of column ``by``."""

    spark: SparkSession
    path: str
    by: str = "date"

    def new_version(self) -> str:
        """A version later than all before it."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def folder(self, version: str, part: str | None = None) -> str:
        """Where the rows of a version belong, or those of one of its parts."""
        return f"{self.path}/version={version}" + (f"/{self.by}={part}" if part is not None else "")

    def publish(self, version: str, parts: Iterable[str], add: bool = False) -> None:
        """Make ``version`` the current one of ``parts``; parts it holds no rows of become empty.

        With ``add`` its rows join those that the parts hold.
        """
        parts = list(parts)
        if parts:
            entries = pa.table({"part": parts, "version": [version] * len(parts), "added": [add] * len(parts)})
            self.spark.createDataFrame(entries).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def versions(self) -> dict[str, list[str]]:
        """The versions that make up every part, oldest first."""
        try:
            entries = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        added = F.coalesce("added", F.lit(False))
        found = entries.groupBy("part").agg(F.coalesce(F.max(F.when(~added, F.col("version"))), F.lit("")).alias("whole"),
                                            F.collect_set(F.when(added, F.col("version"))).alias("added"))
        since = F.filter("added", lambda v: v > F.col("whole"))
        return {r.part: sorted(filter(None, [r.whole, *r.since]))
                for r in found.select("part", "whole", since.alias("since")).collect()}

    def current(self) -> dict[str, str]:
        """The latest version of every part."""
        return {part: versions[-1] for part, versions in self.versions().items()}

    def read(self, schema: T.StructType, parts: Iterable[str] | None = None, kind: str = "parquet") -> DataFrame:
        """Current rows of ``parts``, by default of all, with the part as the last column.

        ``schema`` names the other columns.  The result stays as it is when
        parts are replaced later.
        """
        held = self.versions()
        wanted = held if parts is None else {p: held.get(p, []) for p in parts}
        if missing := sorted(p for p, versions in wanted.items() if not versions):
            raise NeverWritten(f"{self.path} holds no {self.by} {', '.join(missing)}")
        rows = self._stored(schema, {v for versions in wanted.values() for v in versions}, kind)
        # Both columns are folder names, so Spark lists the files of other parts but reads none.
        named = F.concat_ws("/", "version", self.by).isin(
            [f"{v}/{p}" for p, versions in wanted.items() for v in versions])
        return rows.where(named).drop("version")

    def read_version(self, schema: T.StructType, version: str, kind: str = "parquet") -> DataFrame:
        """All rows of one version, published or not."""
        return self._stored(schema, {version}, kind).drop("version")

    def _stored(self, schema: T.StructType, versions: set[str], kind: str) -> DataFrame:
        fields = [f for f in schema.fields if f.name != self.by]
        stored = T.StructType(fields).add(self.by, "string").add("version", "string")
        if not versions:
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.format(kind).schema(stored).option("basePath", self.path).load(
            sorted(map(self.folder, versions)))
        return rows.select(*stored.fieldNames())
