"""Input tables, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import table_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


_tracked: list[list[str]] = []


@contextmanager
def tracked() -> Iterator[list[str]]:
    """A list of the folders that ``stored`` makes until the block ends."""
    made: list[str] = []
    _tracked.append(made)
    try:
        yield made
    finally:
        _tracked.pop()


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that ``stored`` has made in this run and that no result still reads."""
    for name in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a re-read and not the
    steps before it. Both sides of a later join then have an exchange of their
    own, which lets Spark split a partition that a hot key has filled.
    """
    path = scratch_path(df.sparkSession, name)
    for made in _tracked:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_share(key, seed: str):
    """A number from 0 to 1 that depends on ``key`` and ``seed`` alone, for repeatable draws."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
