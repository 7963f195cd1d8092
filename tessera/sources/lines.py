"""Read text files as ``(file, line_no, text)`` rows with exact 1-based line numbers.

Spark's text reader splits large files into byte ranges read by different
tasks and returns no line numbers. Numbers are rebuilt without moving any file
through one task:

1. Each row gets the path and start offset of its split (``_metadata``) and a
   ``monotonically_increasing_id``, which increases along a split's lines.
2. A small aggregate counts the lines of every split and finds its first id.
3. A window over the splits of each file (one row per split, so tiny) turns the
   counts into the number of lines before each split.
4. Joining that back gives ``line_no = lines before the split + position``.

The line terminator handling is Spark's: ``\\n``, ``\\r\\n`` and ``\\r`` end lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_lines(spark: SparkSession, path: str | list[str], relative_to: str | None = None) -> DataFrame:
    """All lines of the text files at ``path`` (files, folders or globs).

    ``relative_to``, when given, is stripped from the front of each file path
    so that layout rules can match folder names such as ``matrix/M/``.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file", "block", "first_seq",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
    )
    numbered = raw.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "text",
    )
    if relative_to is not None:
        prefix = relative_to.rstrip("/").removeprefix("file:") + "/"
        quoted = r"^(file:)?\Q" + prefix + r"\E"
        numbered = numbered.withColumn("file", F.regexp_replace("file", quoted, ""))
    return numbered


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; repeated rows are copies of the same line."""
    return lines.dropDuplicates(["file", "line_no"])


def folder_pattern(folder: str) -> str:
    """Regular expression matching paths that lie in a folder named ``folder``."""
    return r"(^|/)\Q" + folder.strip("/") + r"\E/"


def under(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of files whose path contains the folder ``folder`` (e.g. ``'matrix/M'``)."""
    return lines.where(F.col("file").rlike(folder_pattern(folder)))
