"""File sources and sinks.

CSV output uses RFC 4180 quoting (a quote inside a value is doubled), so values holding
commas, quotes or line breaks survive a write and read-back intact. Writers default to
Spark's ``errorifexists`` mode: exporting to an existing target fails instead of silently
mixing two exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineforge.functions.names import decoded_path

CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    sep: str = ",",
    schema: StructType | str | None = None,
    keep_whitespace: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text. Without a schema every column is a string (no inference)."""
    reader = spark.read.options(**CSV_QUOTE_OPTIONS).option("header", header).option("sep", sep)
    if keep_whitespace:
        reader = reader.option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    if multiline:
        reader = reader.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_write(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    header: bool = False,
    keep_whitespace: bool = False,
) -> None:
    """Write comma-separated text (headerless by default); by default fails if ``path``
    exists. Values are trimmed, as Spark's CSV writer does, unless ``keep_whitespace``."""
    writer = df.write.mode(mode).options(**CSV_QUOTE_OPTIONS).option("header", header)
    if keep_whitespace:
        writer = writer.option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    writer.csv(path)


def csv_append(df: DataFrame, path: str, *, keep_whitespace: bool = False) -> None:
    """Add headerless CSV part files to a shared folder (no de-duplication)."""
    csv_write(df, path, mode="append", keep_whitespace=keep_whitespace)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, ``value`` without its line break, plus the source file path."""
    return spark.read.text(path).select(
        "value", decoded_path("_metadata.file_path").alias("file_path")
    )


def text_write(df: DataFrame, path: str, column: str | Column = "value") -> None:
    """Write one line per row as text part files; fails if ``path`` exists."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def text_write_single(df: DataFrame, path: str, column: str | Column = "value") -> None:
    """Write one line per row into a single text file.

    The rows are moved to one partition only for the final write, so everything upstream
    (including aggregations) keeps its full parallelism.
    """
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).repartition(1).write.mode("errorifexists").text(path)


def file_inventory(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """One row per file under ``folder``: path, name, size and modification time.

    Only file metadata is read (the ``content`` column is never selected), so listing a
    folder of large files costs no data transfer. Spark's listing skips names starting with
    ``_`` or ``.``.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select(
            decoded_path("_metadata.file_path").alias("file_path"),
            decoded_path("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
