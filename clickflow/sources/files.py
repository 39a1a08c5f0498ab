"""Plain text files as line tables and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of lines, ``files_per_trigger`` files per batch."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)
