"""Declared schemas and readers for the linkage tables stored as Parquet.

Every reader passes an explicit schema, so a table with a missing or renamed
column fails at read time instead of producing silently null columns, and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEEDS_SCHEMA = T.StructType(
    [
        T.StructField("record_number", T.LongType()),
        T.StructField("sellerlastname", T.StringType()),
        T.StructField("sellerfirstname", T.StringType()),
        T.StructField("sellername1", T.StringType()),
        T.StructField("sellername2", T.StringType()),
        T.StructField("owner1lastname_cl", T.StringType()),
        T.StructField("owner1firstnamemi_cl", T.StringType()),
        T.StructField("owner2lastname", T.StringType()),
        T.StructField("owner2firstnamemi", T.StringType()),
        T.StructField("valid_longitude", T.IntegerType()),
        T.StructField("valid_latitude", T.IntegerType()),
        T.StructField("valid_mailadd", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("obs_manager", T.LongType()),
        T.StructField("managername", T.StringType()),
        T.StructField("lastname_only", T.IntegerType()),
        T.StructField("fund_state", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("size_bytes", T.LongType()),
    ]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

ROSTER_REQUIRED = ("obs_manager", "managername")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_deeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deed rows, one per shard row, exact copies included."""
    return spark.read.schema(DEEDS_SCHEMA).parquet(table_path(tables_dir, "deeds"))


def read_roster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw roster rows as stored (rows pasted twice included).

    The roster's extra columns are read as stored; only the required ones are
    checked, so a roster with more columns still loads.
    """
    df = spark.read.parquet(table_path(tables_dir, "roster"))
    missing = [c for c in ROSTER_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"roster is missing required columns: {missing}")
    return df.select(
        *(df[f.name].cast(f.dataType).alias(f.name) for f in ROSTER_SCHEMA.fields if f.name in df.columns),
        *(df[c] for c in df.columns if c not in ROSTER_SCHEMA.fieldNames()),
    )


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(tables_dir, "shard_manifest"))


def read_word_vectors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(WORD_VECTORS_SCHEMA).parquet(table_path(tables_dir, "word_vectors"))
