"""Stata (.dta) deed shards, decoded on executors.

Shard files are listed and read by Spark's ``binaryFile`` source (one row per
file, from any Hadoop-compatible filesystem) and decoded with pandas inside
``mapInPandas``, so decoding is spread over the cluster and nothing passes
through the driver.  Each output row carries its file's base name
(``source_file``) and its position in the file (``source_row``, from 0), which
per-shard deduplication relies on.

Stata stores a missing string as ''.  That value is kept as is by default, so
the null guards of the cleaning rules see '' exactly as the matcher does; pass
``blank_as_null=True`` to read '' as null instead.  A column absent from a file's
header is null on every row of that file.  ``binaryFile`` holds a whole file in
one row, which limits a single shard file to 2 GB.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PANDAS_KIND = {
    T.LongType: "Int64",
    T.IntegerType: "Int32",
    T.ShortType: "Int16",
    T.DoubleType: "float64",
    T.FloatType: "float32",
    T.BooleanType: "boolean",
}


def _decode(schema: T.StructType, blank_as_null: bool, chunk_rows: int):
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                base = posixpath.basename(str(path))
                reader = pd.read_stata(io.BytesIO(content), convert_categoricals=False, chunksize=chunk_rows)
                offset = 0
                with reader:
                    for chunk in reader:
                        out = pd.DataFrame(index=range(len(chunk)))
                        for f in schema.fields:
                            if f.name in chunk.columns:
                                col = chunk[f.name].reset_index(drop=True)
                                if isinstance(f.dataType, T.StringType):
                                    col = col.astype(object).where(col.notna(), None)
                                    if blank_as_null:
                                        col = col.where(col != "", None)
                                else:
                                    col = col.astype(_PANDAS_KIND.get(type(f.dataType), "object"))
                                out[f.name] = col
                            else:
                                out[f.name] = None
                        out["source_file"] = base
                        out["source_row"] = range(offset, offset + len(chunk))
                        offset += len(chunk)
                        yield out[names + ["source_file", "source_row"]]

    return run


def read_stata(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    blank_as_null: bool = False,
    glob_filter: str | None = None,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Read every shard file under ``path`` with the declared ``schema`` (without the tag columns)."""
    files = spark.read.format("binaryFile")
    if glob_filter:
        files = files.option("pathGlobFilter", glob_filter)
    raw = files.load(path).select("path", "content")
    out_schema = T.StructType(
        [f for f in schema.fields if f.name not in ("source_file", "source_row")]
        + [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
    )
    inner = T.StructType([f for f in out_schema.fields if f.name not in ("source_file", "source_row")])
    return raw.mapInPandas(_decode(inner, blank_as_null, chunk_rows), out_schema)
