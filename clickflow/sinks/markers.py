"""Small text files that are replaced in one step, to tell readers which version of a table holds."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` beside `path` and rename it over `path`: readers see the old text or the new one, never a part."""
    fs_classes, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    final, draft = _path(spark, path), _path(spark, f"{path}.new")
    out = final.getFileSystem(conf).create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(fs_classes.Options.Rename, 1)
    options[0] = fs_classes.Options.Rename.OVERWRITE
    fs_classes.FileContext.getFileContext(final.getFileSystem(conf).getUri(), conf).rename(draft, final, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text at `path`, or None if there is none yet."""
    final = _path(spark, path)
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(final):
        return None
    stream = fs.open(final)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in `path`, none if it does not exist."""
    final = _path(spark, path)
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(final) if status.isDirectory()) if fs.exists(final) else []
