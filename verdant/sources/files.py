"""File readers and writers.

Text formats lose information unless told otherwise: Spark's CSV writer trims
white space around values and writes timestamps to the millisecond, and its
JSON writer does the same with timestamps. The options below keep every value
exactly, so a table written here reads back unchanged with its declared schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps as ISO text with microseconds, e.g. 2023-01-01T01:16:35.501721.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
}

# Reading: an unquoted empty field is null, a quoted one ("") an empty string.
# Spark's default null marker is the empty string, which would turn "" into
# null too, so the marker is set to a control character that text never holds.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "mode": "FAILFAST",
}

JSON_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "mode": "FAILFAST",
}

_DEFAULT_OPTIONS = {"csv": CSV_READ_OPTIONS, "json": JSON_OPTIONS}
_DEFAULT_WRITE_OPTIONS = {"csv": CSV_WRITE_OPTIONS, "json": JSON_OPTIONS}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV with a header line.

    ``multiline`` allows line breaks inside quoted values (free text). It
    stops Spark from splitting a file between tasks, so it is off by default
    and meant for outputs written as many part files.

    With ``schema`` the columns get the declared types and no inference pass
    runs. Without it Spark infers types with one extra distributed pass:
    integers within 32 bits become ``int``, larger ones ``bigint``, decimals
    ``double``, ISO date-times ``timestamp``, the rest ``string``. Unquoted
    empty fields read as null and quoted empty fields as empty strings.
    """
    opts = {**CSV_READ_OPTIONS, "multiLine": str(multiline).lower(), **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_format(
    spark: SparkSession,
    fmt: str,
    path: str,
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` through the reader named ``fmt`` ('csv', 'json',
    'parquet', 'orc', ...). Text formats get the exact-round-trip options of
    this module unless overridden."""
    opts = {**_DEFAULT_OPTIONS.get(fmt, {}), **options}
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_format(
    df: DataFrame,
    fmt: str,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as ``fmt``; by default the target is replaced."""
    opts = {**_DEFAULT_WRITE_OPTIONS.get(fmt, {}), **options}
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitively, as Spark
    resolves them) and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name, SQL type name.

    Only the schema reaches the driver, never the data.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )


def preview_csv(
    spark: SparkSession, path: str, n: int = 5, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """First ``n`` data rows of a CSV file, typed by inference, and its schema.

    Each file split keeps its rows in file order and splits are numbered in
    file order, so ordering by ``monotonically_increasing_id`` restores it.
    ``orderBy().limit(n)`` keeps n rows per task and merges them, so no task
    ever holds more than n rows. ``multiline`` allows line breaks inside quoted
    values (see ``read_csv``).
    """
    df = read_csv(spark, path, multiline=multiline)
    first = (
        df.withColumn("_pos", F.monotonically_increasing_id())
        .orderBy("_pos")
        .limit(n)
        .drop("_pos")
    )
    return first, schema_report(spark, df)


# Spark stores an empty partition value as null. An empty text, and for
# uniqueness every text that starts with this mark, gets it in front.
EMPTY_MARK = "\u0001"


def _folder_value(key: Column) -> Column:
    marked = (key == "") | key.startswith(EMPTY_MARK)
    return F.when(marked, F.concat(F.lit(EMPTY_MARK), key)).otherwise(key)


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 8


@contextmanager
def _several_open_files(spark: SparkSession) -> Iterator[None]:
    """Let a task keep the files of several folders open at once.

    By default it sorts all of its rows by folder first. With more folders than
    may be open, Spark sorts only the rows of the others.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, _MOST_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    key: str,
    fmt: str = "parquet",
    spread: str = "rebalance",
    **options: str,
) -> None:
    """Write one folder per value of ``key``; null and empty text get their own.

    ``read_partitioned`` gives every value back as it was.

    ``spread`` decides how rows reach the writers:

    - ``"rebalance"`` (default): rows are shuffled on the key with Spark's
      rebalance hint. Adaptive execution then sizes writer tasks by bytes:
      small values share a task, and a value too large for one task (a hot
      key holding a third of the table) is split over as many tasks as its
      size needs. The number of files per value therefore grows with the
      data, not with a fixed setting.
    - ``"as_is"``: no shuffle and, for few values, no sort; each task writes
      one file per value it holds, which suits input already spread over a
      modest number of partitions.
    """
    if isinstance(df.schema[key].dataType, T.StringType):
        df = df.withColumn(key, _folder_value(F.col(key)))
    if spread == "rebalance":
        write_format(df.hint("rebalance", key), fmt, path, partition_by=[key], **options)
    elif spread == "as_is":
        with _several_open_files(df.sparkSession):
            write_format(df, fmt, path, partition_by=[key], **options)
    else:
        raise ValueError(f"unknown spread {spread!r}")


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, key: str, fmt: str = "parquet"
) -> DataFrame:
    """All rows of a layout that ``write_partitioned`` wrote, for a text ``key``."""
    value = F.col(key)
    plain = F.when(value.startswith(EMPTY_MARK), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    return read_format(spark, fmt, path, schema=schema).withColumn(key, plain)


def read_partition(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str,
    value: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of a ``key``-partitioned layout whose key equals ``value``.

    The equality on the partition column becomes a partition filter, so only
    that value's folder is listed and read.
    """
    rows = read_format(spark, fmt, path, schema=schema)
    return rows.where(F.col(key) == _folder_value(F.lit(value))).withColumn(key, F.lit(value))
