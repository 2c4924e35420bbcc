"""Publish a whole linkage run as one release: links, counts and skipped shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators.link import broadcast_if_small
from namelink.operators.reports import links_per_shard, managers_by_score
from namelink.plans import linkage, reports
from namelink.session import scratch_dir
from namelink.sources import releases, tables


def _shard_report(shards: DataFrame, skipped: DataFrame, links: DataFrame) -> DataFrame:
    """One row per shard: whether it was linked, and its links, managers and records."""
    counts = links_per_shard(links)
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links", "managers", "records")]
    status = F.when(F.col("reason").isNull(), "linked").otherwise("skipped").alias("status")
    return shards.join(skipped.select("source_file", "reason"), "source_file", "left").join(counts, "source_file", "left").select("source_file", status, "reason", *zero)


def release_linkage_run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Link all valid shards, publish the run in ``folder`` and return its shard report as readers find it.

    A release holds the tables ``links``, ``shards`` (the report), ``managers_by_score`` and
    ``skipped`` (each skipped shard with its reason).  A repeated run replaces the earlier
    release for every reader; a failed one leaves it in force.  Without ``folder`` the
    release goes to a new one under the session's checkpoint folder.
    """
    folder = folder or scratch_dir(spark, "linkage-run")
    releases.check_apart(folder, tables_dir)
    roster, deeds, manifest = (read(spark, tables_dir) for read in (tables.read_roster_table, tables.read_deeds, tables.read_manifest))

    def write(target: str) -> None:
        skipped = releases.saved(spark, target, "skipped", reports.quarantine_bad_shards(spark, tables_dir))
        valid = deeds.join(broadcast_if_small(skipped.select("source_file")), "source_file", "left_anti")
        links = releases.saved(spark, target, "links", linkage.link_scored_from(roster, valid))
        shards = manifest.select("source_file").unionByName(deeds.select("source_file")).distinct()
        releases.saved(spark, target, "shards", _shard_report(shards, skipped, links))
        releases.saved(spark, target, "managers_by_score", managers_by_score(links))

    return releases.read(spark, folder, "shards", releases.publish(spark, folder, write))
