"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from lakehist.sources.tables import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write the rows once under spark.checkpoint.dir and read them back.

    Later steps then start from the written table, so a lost executor costs no
    more than the tasks it was running.  With ``free_shuffles`` Spark deletes
    what the write has shuffled as soon as it ends, which saves disk where
    several large steps follow each other.
    """
    path = run_folder(df.sparkSession, name)
    with _freed_shuffles(df.sparkSession) if free_shuffles else nullcontext():
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
