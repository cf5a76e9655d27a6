"""Steps that cut lineage by writing a table to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstats.session import work_location
from clickstats.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table below ``spark.checkpoint.dir``.

    A lost executor then costs a re-read instead of everything before it, and
    values that depend on how rows were dealt to tasks stay as first computed.
    """
    spark = df.sparkSession
    path = work_location(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
