"""Result tables that streams keep up to date and that stay as small as their result.

A stream adds the changes of each trigger; readers see one row per key. The table is
a few folders of rows, each at least twice as large as the next newer one. New rows
are merged with all folders that are not, so a row is rewritten about as often as the
table doubles, the folders number the logarithm of its rows, and what is stored is at
most about twice the result, however many triggers there were.

Each trigger ends with a small version file that names the folders. It appears whole,
and only then counts: a reader takes the newest one and sees that version to its end,
and a trigger run again after a crash finds itself done, or starts over. What no recent
version names is deleted, but only if this object wrote it: the few folders left from
before a restart stay, unread, and can be cleared by whoever owns the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources import files

# Versions that stay readable after newer ones have appeared.
KEPT_VERSIONS = 10

Merge = Callable[[DataFrame], DataFrame]


def totals(keys: list[str], *counts: str) -> Merge:
    """Rows of a key add up."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def newest(keys: list[str], order: str) -> Merge:
    """Of the rows of a key, the one with the largest ``order`` counts."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != order]
        last = rows.groupBy(*keys).agg(F.max(F.struct(order, *values)).alias("_last"))
        return last.select(*[F.col(c if c in keys else f"_last.{c}").alias(c) for c in rows.columns])

    return merge


class ResultTable:
    """A table at ``path`` of rows that ``merge`` reduces to one a key.

    ``merge`` must not care in which order or grouping rows are merged.
    """

    def __init__(self, path: str, schema: StructType, merge: Merge, kept_versions: int = KEPT_VERSIONS) -> None:
        self.path, self.schema, self._merge, self._kept = path.rstrip("/"), schema, merge, kept_versions
        self._written: list[str] = []  # folders and version files of this object, the only ones it deletes

    def _version(self, spark: SparkSession, name: str | None = None) -> dict:
        if name is None:
            found = files.names(spark, f"{self.path}/versions")
            if not found:
                return {"batch": -1, "parts": []}
            name = found[-1]
        return json.loads(files.read_text(spark, f"{self.path}/versions/{name}"))

    def last_batch(self, spark: SparkSession) -> int:
        """The last trigger whose changes the table holds; -1 before the first."""
        return self._version(spark)["batch"]

    def _rows(self, spark: SparkSession, parts: list) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{name}" for name, _ in parts])

    def _write(self, rows: DataFrame) -> list:
        name = uuid.uuid4().hex
        self._written.append(f"rows/{name}")
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/rows/{name}")
        return [name, rows.sparkSession.read.schema(self.schema).parquet(f"{self.path}/rows/{name}").count()]

    def add(self, changes: DataFrame, batch_id: int, needed: Column | None = None) -> None:
        """Merge in the changes of a trigger; one that the table already holds changes nothing.

        Merged rows that are no longer ``needed`` are left out when their folder is
        rewritten. Until then readers see them.
        """
        spark = changes.sparkSession
        version = self._version(spark)
        if batch_id <= version["batch"]:
            return
        parts, new = version["parts"], [self._write(changes)]
        while parts and parts[-1][1] < 2 * sum(rows for _, rows in new):
            new.append(parts.pop())
        if len(new) > 1:
            merged = self._merge(self._rows(spark, new))
            new = [self._write(merged if needed is None else merged.where(needed))]
        self._commit(spark, batch_id, parts + [part for part in new if part[1]])

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table."""
        spark = rows.sparkSession
        if batch_id > self.last_batch(spark):
            self._commit(spark, batch_id, [self._write(rows)])

    def _commit(self, spark: SparkSession, batch_id: int, parts: list) -> None:
        name = f"{batch_id:012d}"
        files.write_text(spark, f"{self.path}/versions/{name}", json.dumps({"batch": batch_id, "parts": parts}))
        self._written.append(f"versions/{name}")
        recent = files.names(spark, f"{self.path}/versions")[-self._kept:]
        needed = {f"versions/{x}" for x in recent}
        needed |= {f"rows/{part}" for x in recent for part, _ in self._version(spark, x)["parts"]}
        for old in [x for x in self._written if x not in needed]:
            files.delete(spark, f"{self.path}/{old}")
            self._written.remove(old)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as of the newest version. The result stays readable for the next few triggers."""
        return self._merge(self._rows(spark, self._version(spark)["parts"]))
