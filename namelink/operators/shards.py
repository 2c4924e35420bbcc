"""Shard-level data checks: header and row-count validation, arrival order, overlap between
shards, digit-tag collisions and blank/null profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.text import digit_tag, has_edge_ws
from namelink.operators import rules
from namelink.session import checkpoint_root

RAW_NAME_COLUMNS = (
    "sellerlastname",
    "sellerfirstname",
    "sellername1",
    "sellername2",
    "owner1lastname_cl",
    "owner1firstnamemi_cl",
    "owner2lastname",
    "owner2firstnamemi",
)


def latest_deliveries(manifest: DataFrame) -> DataFrame:
    """The latest delivery of each file (greatest arrival, ties by greatest delivery id)."""
    latest = F.max_by(F.struct(*manifest.columns), F.struct("arrived_at", "delivery_id"))
    return manifest.groupBy("source_file").agg(latest.alias("d")).select("d.*")


def present_rows(deeds: DataFrame) -> DataFrame:
    """Distinct row positions actually present per shard file."""
    return deeds.select("source_file", "source_row").distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("present_rows")
    )


def quarantine_bad_shards(manifest: DataFrame, deeds: DataFrame, required=rules.REQUIRED_SHARD_COLUMNS) -> DataFrame:
    """Files whose latest delivery lacks a required column or whose row count disagrees."""
    required_arr = F.array(*[F.lit(c) for c in required])
    latest = latest_deliveries(manifest)
    checked = latest.join(present_rows(deeds), "source_file", "left").select(
        "source_file",
        F.filter(required_arr, lambda c: ~F.array_contains(F.col("column_names"), c)).alias("missing"),
        "declared_rows",
        F.coalesce("present_rows", F.lit(0)).cast("bigint").alias("present_rows"),
    )
    reason = (
        F.when(F.size("missing") > 0, F.lit("missing_columns"))
        .when(F.col("declared_rows").isNotNull() & (F.col("declared_rows") != F.col("present_rows")), F.lit("row_count_mismatch"))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "source_file",
            "reason",
            F.when(F.col("reason") == "missing_columns", F.col("missing"))
            .otherwise(F.array().cast("array<string>"))
            .alias("missing_columns"),
            "declared_rows",
            "present_rows",
        )
    )


def min_over_later(df: DataFrame, key: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the smallest ``value`` among rows whose ``key`` sorts after this row's key.

    ``key`` must be unique.  Rows are range-partitioned on ``key``, so every row
    of a partition sorts before every row of the next one.  Each partition takes
    its own running minimum from the back; a table of one minimum per partition
    (as many rows as partitions, not as rows) supplies the minimum of all later
    partitions.  No task ever holds more than its range partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once: the partition ids must be the same for the rows and the per-partition minima.
    ranged = df.repartitionByRange(n, key).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_pid").orderBy(F.desc(key)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.min(value).over(within))
    later_parts = Window.orderBy(F.desc("_pid")).rowsBetween(Window.unboundedPreceding, -1)
    part_min = ranged.groupBy("_pid").agg(F.min(value).alias("_pmin")).select(
        "_pid", F.min("_pmin").over(later_parts).alias("_later")
    )
    return local.join(F.broadcast(part_min), "_pid", "left").select(
        *df.columns, F.least("_local", "_later").alias(name)
    )


def shard_arrival_lateness(manifest: DataFrame) -> DataFrame:
    """Per delivery: is it a re-delivery, and did a later-numbered file arrive before it?

    The "later-numbered files" test needs, for each file, the earliest arrival
    among all files that sort after it: a minimum over later files of the
    per-file earliest arrivals (one row per file), joined back to the deliveries.
    """
    by_file = Window.partitionBy("source_file").orderBy("arrived_at", "delivery_id")
    first_arrival = manifest.groupBy("source_file").agg(F.min("arrived_at").alias("first_at"))
    earliest_after = min_over_later(first_arrival, "source_file", "first_at", "earliest_after").select(
        "source_file", "earliest_after"
    )
    late = F.coalesce(F.col("earliest_after") < F.col("arrived_at"), F.lit(False))
    # Wall-clock difference: arrival times have no zone, so no clock change may touch them.
    behind = F.col("arrived_at").cast("timestamp_ntz") - F.col("earliest_after").cast("timestamp_ntz")
    units = (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    seconds = sum((F.extract(F.lit(unit), behind).cast("double") * size for unit, size in units), F.lit(0.0))
    return (
        manifest.withColumn("redelivery", F.row_number().over(by_file) > 1)
        .join(earliest_after, "source_file", "left")
        .select(
            "delivery_id",
            "source_file",
            "arrived_at",
            "redelivery",
            late.alias("late"),
            F.when(late, seconds / F.lit(86400.0)).alias("days_behind"),
        )
    )


def shard_overlap(deduped: DataFrame, keys=rules.NAME_COLUMNS) -> DataFrame:
    """Name combinations present in two or more shard files."""
    order = list(RAW_NAME_COLUMNS)
    order = [c.replace("_cl", "") for c in order]
    return (
        deduped.groupBy(*keys)
        .agg(F.array_sort(F.collect_set("source_file")).alias("source_files"))
        .withColumn("file_count", F.size("source_files"))
        .filter(F.col("file_count") >= 2)
        .select(*order, "file_count", "source_files")
    )


def file_tag_collisions(deeds: DataFrame) -> DataFrame:
    """Digit tags shared by different shard files, with those files and their row counts."""
    per_file = deeds.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_file.withColumn("file_name", digit_tag("source_file"))
        .groupBy("file_name")
        .agg(
            F.array_sort(F.collect_list("source_file")).alias("source_files"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("file_count", F.size("source_files"))
        .filter(F.col("file_count") >= 2)
        .select("file_name", "file_count", "source_files", "rows")
    )


def blank_vs_null_profile(deeds: DataFrame, columns=RAW_NAME_COLUMNS) -> DataFrame:
    """Per shard and name column: rows, nulls, '' values and white-space-padded values.

    One aggregate over the shard computes every column's counts; the result is
    then unpivoted to one row per (shard, column).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c) == "").alias(f"{c}__blanks"),
            F.count_if(has_edge_ws(c)).alias(f"{c}__padded"),
        ]
    wide = deeds.groupBy("source_file").agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blanks").alias("blanks"),
            F.col(f"{c}__padded").alias("padded"),
        )
        for c in columns
    ]
    return wide.select("source_file", "rows", F.inline(F.array(*cells))).select(
        "source_file", "column_name", "rows", "nulls", "blanks", "padded"
    )


def seller_name_disagreements(deduped: DataFrame) -> DataFrame:
    """Per shard: first sellers whose split surname differs from the first word of the full name."""
    checked = deduped.filter(
        F.col("sellerlastname").isNotNull()
        & (F.col("sellerlastname") != "")
        & F.col("sellername1").isNotNull()
        & (F.col("sellername1") != "")
    )
    first_word = F.substring_index("sellername1", " ", 1)
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("sellerlastname") != first_word).alias("disagree"),
    )
