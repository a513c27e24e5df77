"""Read Parquet tables from a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.sources.files import Location, require_input

_MIN_REPARTITION_BYTES = 1 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``.

    A single file with one or two row groups would be read and processed by only one or two tasks. With
    ``spread``, it is repartitioned across all cores. Other tables are never shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    require_input(spark, path)
    table = spark.read.parquet(path)
    location = Location(spark, path)
    if (
        spread
        and location.file_size() > _MIN_REPARTITION_BYTES
        and location.row_groups() <= 2
    ):
        return table.repartition(
            spark.sparkContext.defaultParallelism, "_metadata.row_index"
        )
    return table
