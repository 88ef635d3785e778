"""Readers of the text and embedding tables, and tables written along the way.

Readers pick their columns by name, so extra columns never reach an operator.
Intermediate results go to the folder named by ``spark.checkpoint.dir`` as
committed Parquet tables: later steps read files that outlive any executor
instead of recomputing, or losing, what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, work_path
from ..sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a stored table."""
    return configure(spark).read.parquet(table_path(folder, name)).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back with the same columns."""
    spark = configure(df.sparkSession)
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_of(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``: the same ones however the rows are partitioned."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.xxhash64(*key) < -(1 << 63) + int((1 << 64) * size / total))
