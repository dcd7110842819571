"""Folders of JSON documents, one per file, each under a name of its own.

Spark names the files it writes itself. Here the tasks write the documents,
through Arrow's file systems, so a folder may lie on a shared disk, HDFS or an
object store.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def indented(document: str) -> bytes:
    """A JSON text laid out anew, two spaces a level; half surrogate pairs, which UTF-8 lacks, stay escaped."""
    value = json.loads(document)
    try:
        return json.dumps(value, indent=2, ensure_ascii=False).encode()
    except UnicodeEncodeError:
        return json.dumps(value, indent=2).encode()


def write_documents(named: DataFrame, path: str) -> int:
    """Write ``named (name, document)`` as files ``<name>.json`` and return their number.

    The first column names the file. A document is written under a hidden
    name first and then takes its own, so a reader never sees half a file,
    and a task that runs twice leaves the same files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _folder(path)
        for part in batches:
            for name, document in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                hidden = f"{root}/.{name}-{uuid.uuid4().hex}"
                with target.open_output_stream(hidden) as out:
                    out.write(indented(document))
                target.move(hidden, f"{root}/{name}.json")
            yield pa.RecordBatch.from_pydict({"files": pa.array([part.num_rows], pa.int64())})

    target, root = _folder(path)
    target.create_dir(root)
    return named.mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder as ``(name, document)``."""
    files = spark.read.option("pathGlobFilter", "*.json").text(path, wholetext=True)
    return files.select(F.regexp_extract("_metadata.file_name", r"^(.*)\.json$", 1).alias("name"), F.col("value").alias("document"))
