"""Text datasets with a folder each, named ``dataset=...`` as Spark writes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordinal import rank_within
from tessera.sources.text import number_lines

LINE_BLOCK = 1_000_000


def _raw(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    # Given types keep Spark from reading a folder such as dataset=007 as a number.
    schema = ", ".join(f"{c} string" for c in ("value", *folders))
    return spark.read.schema(schema).option("lineSep", "\n").text(path)


def read_folder_lines(spark: SparkSession, path: str, folders: Sequence[str] = ("dataset",)) -> DataFrame:
    """``folders..., file, line_no, line``: all lines below ``path`` with the folders they lie in.

    Lines end at line feeds only, so carriage returns are part of them. A
    folder level named ``file`` stands for the file itself.
    """
    lines = number_lines(_raw(spark, path, folders), list(folders))
    return lines.drop("path") if "file" in folders else lines.withColumnRenamed("path", "file")


def with_positions(lines: DataFrame, folders: Sequence[str], name: str = "line_no") -> DataFrame:
    """Number each dataset's lines over all its files in path order."""
    ranked = rank_within(
        lines, list(folders), ["file", "line_no"], {"_file": F.col("file"), "_block": F.floor(F.col("line_no") / LINE_BLOCK)}, "_pos"
    )
    return ranked.withColumn(name, F.col("_pos")).drop("_pos")


def read_keyed(spark: SparkSession, path: str, key: str, key_type: str, value: str, folders: Sequence[str] = ("dataset",)) -> DataFrame:
    """``folders..., key, value`` from lines that :func:`tessera.sources.writers.write_keyed` wrote, values as doubles."""
    fields = F.split("value", "\t")
    return _raw(spark, path, folders).select(*folders, fields[0].cast(key_type).alias(key), fields[1].cast("double").alias(value))
