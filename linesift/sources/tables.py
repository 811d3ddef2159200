"""Reading the line tables the jobs start from.

A line table holds one raw line per row in a ``value`` column, with an ingest
id (``line_id`` or ``line_no``) beside it. Parquet tables are read with column
pruning and predicate pushdown; plain text folders are read one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def id_columns(lines: DataFrame, name: str = "line_id") -> list[str]:
    """The ingest id column when the lines carry one; plain text lines have none."""
    return [name] if name in lines.columns else []


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from ``path``.

    A ``.parquet`` path (file or folder) is a line table and keeps all its
    columns; anything else is read as text files, one ``value`` row per line.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.text(path)
