"""Exact duplicates found by merging sorted runs of text digests in a tree.

Documents are dealt into runs, each sorted by digest, with one entry per text: its
largest id and its count.  In every round ``FAN_IN`` runs exchange their entries, so that
each of the merged runs holds one range of their digests; a task merges what it receives
in digest order.  After the last round every range is whole.  The number of runs stays
the same in all rounds, and no task ever holds the entries of all texts.

The result travels back down through the first runs, so the copies of one text, however
many, are never gathered in one task.  Entries merge only where SHA-256 and length in
bytes both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.storage import stored

ROUND_BITS = 3
FAN_IN = 1 << ROUND_BITS
RUN_ROWS = 500_000


def _merged(entries: DataFrame) -> DataFrame:
    """``entries`` with one row per text in each run, merged in digest order.

    The largest id is taken as a structure, which Spark aggregates by merging sorted rows.
    """
    place = ["part", "run"]
    runs = entries.repartition(*place).sortWithinPartitions(*place, "sha", "size")
    merged = runs.groupBy(*place, "sha", "size").agg(F.max(F.struct("keep_id")).alias("last"), F.sum("group_size").alias("group_size"))
    return merged.select(*place, "sha", "size", F.col("last.keep_id").alias("keep_id"), "group_size")


def mark_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """For every document the id that stays of its text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal only if identical; null counts as empty.  The largest ``doc_id``
    stays; rows without one stay only if no copy has one.  Rows repeated with the same
    id get the same answer.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("sha"), F.octet_length(text).alias("size")))
    rounds, rows = 2, digests.count()
    while FAN_IN**rounds * run_rows < rows:
        rounds += 1
    digests = digests.withColumn("run", F.pmod(F.xxhash64("doc_id", "sha"), F.lit(FAN_IN**rounds)))
    leaves = stored(_merged(digests.select(F.lit(0).cast("bigint").alias("part"), "run", "sha", "size", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))))
    level = leaves
    front = F.conv(F.hex(F.substring("sha", 1, 4)), 16, 10).cast("bigint")
    for turn in range(1, rounds + 1):
        level = _merged(level.withColumns({"part": F.shiftright(front, 32 - ROUND_BITS * turn), "run": F.shiftright("run", ROUND_BITS)}))
    per_run = leaves.select("sha", "size", "run").join(level.select("sha", "size", "keep_id", "group_size"), ["sha", "size"])
    return digests.join(per_run, ["sha", "size", "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
