"""The typed archive as a table that landed files are loaded into, each one once.

Every load writes its rows, the lines it set aside and its ledger into a folder of its
own. A small file that names this folder ends the load. It appears whole, and only then
do readers and later loads see the folder, so a file is in the archive with all its
lines or not at all, also after a crash. What a crashed load leaves behind is never
read. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, work_path
from ..sources import files, tables
from ..sources.sinks import stored
from .archive_jobs import validate_landed

LEDGER_SCHEMA = "file_name string, status string, lines bigint, added bigint, quarantined bigint, first_ts timestamp, last_ts timestamp"
QUARANTINE_SCHEMA = "file_name string, line_no int, reason string"


class LoadedArchive:
    """An archive below the folder ``path``, which all executors share."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _read(self, spark: SparkSession, name: str, schema) -> DataFrame:
        loads = [files.read_text(spark, f"{self.path}/done/{x}") for x in files.names(spark, f"{self.path}/done")]
        found = [f"{self.path}/loads/{load}/{name}" for load in loads]
        found = [folder for folder in found if files.exists(spark, folder)]
        return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)

    def articles(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "articles", tables.ARCHIVE_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The lines set aside, with their reason."""
        return self._read(spark, "quarantine", QUARANTINE_SCHEMA)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """What each loaded file gave."""
        return self._read(spark, "ledger", LEDGER_SCHEMA).where(F.col("status") == "loaded")

    def _finish(self, spark: SparkSession, load: str) -> None:
        number = len(files.names(spark, f"{self.path}/done"))
        files.write_text(spark, f"{self.path}/done/{number:09d}", load)

    def start(self, articles: DataFrame) -> None:
        """Take over an archive that exists already. Its files count as loaded."""
        spark, load = articles.sparkSession, uuid.uuid4().hex
        rows = stored(articles.select(*tables.ARCHIVE_SCHEMA.fieldNames()), f"{self.path}/loads/{load}/articles")
        stored(rows.select("file_name").distinct(), f"{self.path}/loads/{load}/files")
        self._finish(spark, load)

    def load(self, lines: DataFrame) -> DataFrame:
        """Add the files that are new among ``lines``, and return what each file gave, which is nothing for those that were there.

        ``lines`` holds whole files. Bad lines go to the quarantine, all others to the archive.
        """
        spark, load = lines.sparkSession, uuid.uuid4().hex
        out = f"{self.path}/loads/{load}"
        known = self._read(spark, "files", "file_name string").select(F.col("file_name").alias("known"))
        bad, good = validate_landed(lines.join(known, F.col("file_name").eqNullSafe(F.col("known")), "left_anti"), out)
        one, none, no_ts = F.lit(1), F.lit(0), F.lit(None).cast("timestamp")
        parts = [
            rows.select("file_name", a.alias("lines"), b.alias("added"), c.alias("quarantined"), ts.alias("ts"))
            for rows, a, b, c, ts in ((lines, one, none, none, no_ts), (good, none, one, none, F.col("ts")), (bad, none, none, one, no_ts))
        ]
        ledger = parts[0].union(parts[1]).union(parts[2]).groupBy("file_name").agg(
            F.sum("lines").alias("lines"), F.sum("added").alias("added"), F.sum("quarantined").alias("quarantined"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        )
        # Every line of a new file is in one of the two tables.
        status = F.when(F.col("added") + F.col("quarantined") > 0, "loaded").otherwise("skipped").alias("status")
        ledger = stored(ledger.select("file_name", status, "lines", "added", "quarantined", "first_ts", "last_ts"), f"{out}/ledger")
        stored(ledger.where(F.col("status") == "loaded").select("file_name"), f"{out}/files")
        self._finish(spark, load)
        return ledger


def archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files into a copy of the archive and return what each one gave."""
    archive = LoadedArchive(work_path(configure(spark), "archive_load"))
    archive.start(tables.articles(spark, folder))
    return archive.load(tables.landed_lines(spark, folder))
