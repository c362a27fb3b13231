"""Official timing and weather text files, one per session, whatever the order of their columns."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

BATCH_ROWS = 10_000


def read_official_files(spark: SparkSession, folder: str, schema: T.StructType, separator: str = ";") -> DataFrame:
    """All rows of the text files anywhere below ``folder``, typed by ``schema``.

    Each file's own header line says where its columns are: names are trimmed and compared without case, unknown columns are
    ignored and missing ones null.  Quoted values may hold separators, doubled quotes and line breaks, and keep their outer
    spaces.  Empty values and numbers that cannot be read are null.
    """
    names = schema.names
    text = pa.schema([(name, pa.string()) for name in names])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for content in (content for batch in batches for content in batch["content"]):
            lines = csv.reader(io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8-sig", newline=""), delimiter=separator)
            header = [name.strip().lower() for name in next(lines, [])]
            place = [header.index(name.lower()) if name.lower() in header else len(header) for name in names]
            while chunk := list(islice(lines, BATCH_ROWS)):
                columns = [[row[at] or None if at < len(row) else None for row in chunk if row] for at in place]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in columns], schema=text)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("content")
    found = files.mapInArrow(rows, ", ".join(f"`{name}` string" for name in names))
    return found.select(*(F.col(f.name) if f.dataType == T.StringType() else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))
