"""Reading and writing the standings tables.

Tables are Parquet files or folders named after the table inside a data
folder. Reads declare nothing beyond the file's own schema (Parquet carries
it), so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it.

    Shared cluster storage (HDFS, object stores) is reached through Hadoop's
    ``FileSystem`` for the path's scheme, so the answer is the same on every
    machine; a plain local check is the fallback where the JVM is not at
    hand (a remote Spark Connect session).
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return os.path.exists(path.removeprefix("file:"))
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``{name}.parquet``, or a folder ``{name}``."""
    base = data_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    if not path_exists(spark, parquet) and path_exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table; a missing table raises ``FileNotFoundError``."""
    path = table_path(spark, data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return spark.read.parquet(path)


def table_version(table: DataFrame) -> str:
    """A short text that changes when files of a stored table are added, removed or rewritten.

    It is made from the files' paths, sizes and times, which Spark adds up
    without reading any column.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def write_table(df: DataFrame, out_dir: str, name: str, *, partition_by: tuple[str, ...] = ()) -> str:
    """Store table ``name`` as a new Parquet folder in ``out_dir`` and return its path.

    A stored table is never replaced or added to: if the folder exists, the
    write is refused. Each run therefore writes to a folder of its own.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder below the shared scratch folder and read back.

    Unlike a checkpoint, which keeps whole rows as they are in memory, the
    files are compressed by column and take a small part of that room.
    """
    spark = table.sparkSession
    return spark.read.parquet(write_table(table, scratch_path(spark, "tables"), name))


#: A null is written as \\N; text that starts with a backslash gets a second one, so it can't be taken for a null.
CSV_OPTIONS = {
    "header": True, "nullValue": r"\N", "emptyValue": "", "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: Columns that give the rows of a CSV table in the order in which they were written.
FILE_ORDER = ("file_number", "file_place")


def write_csv_table(df: DataFrame, out_dir: str, name: str, order: tuple[str, ...] = (), compression: str = "none") -> str:
    """Store table ``name`` as headed CSV files in a new folder and return its path; no value is lost on the way.

    Null and empty text stay apart, doubles keep all digits and timestamps
    their microseconds. Rows are written in ``order``, if given, whose columns
    need not be part of the table: name them with a leading ``__``. With
    ``compression`` (such as ``gzip``) each file is compressed as a whole.
    """
    path = f"{out_dir.rstrip('/')}/{name}.csv"
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = [
        F.when(F.startswith(F.col(c), F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
        for c, kind in df.dtypes if not c.startswith("__")
    ]
    df.select(*columns).write.options(**CSV_OPTIONS | {"emptyValue": '""'}, compression=compression).csv(path)
    return path


def read_csv_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read what ``write_csv_table`` has stored, with ``FILE_ORDER`` as further columns; a missing table raises ``FileNotFoundError``."""
    path = f"{data_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    table = spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    columns = [
        F.when(F.startswith(F.col(c), F.lit("\\")), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
        for c, kind in table.dtypes
    ]
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return table.select(*columns, number.alias(FILE_ORDER[0]), F.monotonically_increasing_id().alias(FILE_ORDER[1]))
