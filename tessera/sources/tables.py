"""Named catalog tables stored as comma-delimited text.

``recreate_table`` drops a table if it exists and creates it empty, stored as
CSV at a location the caller chooses (a shared folder, not the driver's working
directory). ``load_table`` replaces a table's rows (``INSERT OVERWRITE``), so
loading twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def recreate_table(spark: SparkSession, name: str, schema: str, location: str, sep: str = ",") -> None:
    """Drop ``name`` if present and create it empty as delimited text at ``location``.

    A temporary view of the same name, which would hide the table, is dropped
    too. White space is kept exactly on write and read (the CSV writer trims it
    by default). Every value is quoted and null has a mark of its own, so empty
    texts and line breaks within a value read back as they were.
    """
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({schema}) USING csv "
        f"OPTIONS (sep '{sep}', header 'false', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false', quoteAll 'true', escape '\"', multiLine 'true', lineSep '\\n', "
        f"nullValue '\\\\N', emptyValue '') LOCATION '{location}'"
    )


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the rows of table ``name`` with ``rows`` and return the table by name."""
    columns = spark.table(_quote(name)).columns
    rows.select(*columns).write.insertInto(_quote(name), overwrite=True)
    spark.catalog.refreshTable(_quote(name))
    return spark.table(_quote(name))
