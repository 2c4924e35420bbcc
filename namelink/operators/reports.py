"""Reports over link rows: funnels, coverage, tiers, histograms and per-manager summaries.

Distinct counts are computed by first reducing to the distinct key at the finest
grain needed (a hash aggregate that combines map-side) and then counting rows,
instead of several ``count_distinct`` columns in one aggregate, which Spark
would plan with an ``Expand`` that multiplies every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.operators.link import broadcast_if_small, link_parties_in_order
from namelink.session import written


def match_funnel(links: DataFrame) -> DataFrame:
    """Per shard and role: managers matching on last; last + first; all three names."""
    best = links.groupBy("source_file", "sellerORowner", "obs_manager").agg(F.min("Scoring").alias("best"))
    return best.groupBy("source_file", "sellerORowner").agg(
        F.count("obs_manager").alias("managers_last"),
        F.count(F.when(F.col("best") <= 2, F.col("obs_manager"))).alias("managers_last_first"),
        F.count(F.when(F.col("best") == 1, F.col("obs_manager"))).alias("managers_full"),
    )


def score_histogram(links: DataFrame, role: str = "owner2") -> DataFrame:
    """Link rows per score in each shard for one role, most frequent score first."""
    return (
        links.filter(F.col("sellerORowner") == role)
        .groupBy("source_file", "Scoring")
        .agg(F.count(F.lit(1)).alias("link_rows"))
        .orderBy("source_file", F.desc("link_rows"), "Scoring")
    )


def link_coverage(links: DataFrame) -> DataFrame:
    """Distinct managers and records per shard, plus a total row (source_file null).

    The links are read once: each row yields a tagged manager key and record key,
    reduced to distinct ``(source_file, kind, id)``.  Per-file counts and the
    cross-file totals are both computed from that one distinct set.
    """
    keys = links.select(
        "source_file",
        F.inline(
            F.array(
                F.struct(F.lit("m").alias("kind"), F.col("obs_manager").alias("id")),
                F.struct(F.lit("r").alias("kind"), F.col("record_number").alias("id")),
            )
        ),
    ).distinct()
    per_file = keys.groupBy("source_file").agg(
        F.count(F.when(F.col("kind") == "m", F.col("id"))).alias("managers"),
        F.count(F.when(F.col("kind") == "r", F.col("id"))).alias("records"),
    )
    totals = (
        keys.select("kind", "id")
        .distinct()
        .agg(
            F.count(F.when(F.col("kind") == "m", F.col("id"))).alias("managers"),
            F.count(F.when(F.col("kind") == "r", F.col("id"))).alias("records"),
        )
        .select(F.lit(None).cast("string").alias("source_file"), "managers", "records")
    )
    return per_file.unionByName(totals)


def links_per_shard(links: DataFrame) -> DataFrame:
    """Links, distinct managers and distinct records of every shard that has links."""
    return links.groupBy("source_file").agg(
        F.count("*").alias("links"), F.count_distinct("obs_manager").alias("managers"), F.count_distinct("record_number").alias("records")
    )


def approx_link_coverage(links: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch-based distinct managers and records per shard plus a total.

    Each shard keeps an HLL sketch; the total merges the shard sketches, so the
    work is one pass and the per-shard sketches could be stored and merged as new
    deliveries arrive.
    """
    sketches = links.groupBy("source_file").agg(
        F.hll_sketch_agg("obs_manager", lg_config_k).alias("m"),
        F.hll_sketch_agg("record_number", lg_config_k).alias("r"),
    )
    per_file = sketches.select(
        "source_file",
        F.hll_sketch_estimate("m").alias("managers_approx"),
        F.hll_sketch_estimate("r").alias("records_approx"),
    )
    total = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("m")).alias("managers_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("r")).alias("records_approx"),
    ).withColumn("source_file", F.lit(None).cast("string"))
    return per_file.unionByName(total)


def _manager_flags(links: DataFrame) -> DataFrame:
    return links.groupBy("obs_manager").agg(
        F.max((F.col("Scoring") == 1).cast("int")).alias("s1"),
        F.max((F.col("Scoring") == 2).cast("int")).alias("s2"),
        F.max((F.col("Scoring") == 3).cast("int")).alias("s3"),
    )


def managers_per_tier(links: DataFrame) -> DataFrame:
    """Distinct managers overall and with any link of score 1, 2 and 3 (tiers overlap)."""
    return _manager_flags(links).agg(
        F.count("obs_manager").alias("managers"),
        F.count(F.when(F.col("s1") == 1, F.col("obs_manager"))).alias("tier1"),
        F.count(F.when(F.col("s2") == 1, F.col("obs_manager"))).alias("tier2"),
        F.count(F.when(F.col("s3") == 1, F.col("obs_manager"))).alias("tier3"),
    )


def managers_by_file_and_score(links: DataFrame) -> DataFrame:
    """Counts = distinct non-null managers per (file tag, score)."""
    return (
        links.filter(F.col("file_name").isNotNull() & F.col("Scoring").isNotNull() & F.col("obs_manager").isNotNull())
        .select("file_name", "Scoring", "obs_manager")
        .distinct()
        .groupBy("file_name", "Scoring")
        .agg(F.count(F.lit(1)).alias("Counts"))
    )


def managers_by_score(links: DataFrame) -> DataFrame:
    """Counts = distinct non-null managers per score across all files."""
    return (
        links.filter(F.col("Scoring").isNotNull() & F.col("obs_manager").isNotNull())
        .select("Scoring", "obs_manager")
        .distinct()
        .groupBy("Scoring")
        .agg(F.count(F.lit(1)).alias("Counts"))
    )


def links_with_group_count(triples: DataFrame) -> DataFrame:
    """Attach to each (manager, score, tag) triple its group's non-null manager count.

    The group counts are aggregated first and joined back; the join input is one
    row per (tag, score), so adaptive execution broadcasts it by its measured size
    instead of sending a whole large group to one window task.
    """
    triples = triples.select("obs_manager", "Scoring", "file_name").distinct()
    counts = triples.groupBy(F.col("file_name").alias("_f"), F.col("Scoring").alias("_s")).agg(
        F.count("obs_manager").alias("Counts")
    )
    cond = F.col("file_name").eqNullSafe(F.col("_f")) & F.col("Scoring").eqNullSafe(F.col("_s"))
    return triples.join(counts, cond, "left").select(
        "obs_manager", "Scoring", "file_name", F.coalesce("Counts", F.lit(0)).alias("Counts")
    )


def manager_best_score(links: DataFrame) -> DataFrame:
    """Per manager: best score, links, distinct records and links by role."""
    per_record = links.groupBy("obs_manager", "source_file", "record_number").agg(
        F.min("Scoring").alias("best"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("sellerORowner") == "seller", 1)).alias("ns"),
        F.count(F.when(F.col("sellerORowner").isin("owner1", "owner2"), 1)).alias("no"),
    )
    return per_record.groupBy("obs_manager").agg(
        F.min("best").cast("int").alias("best_score"),
        F.sum("n").alias("links"),
        F.count(F.lit(1)).alias("records"),
        F.sum("ns").alias("seller_links"),
        F.sum("no").alias("owner_links"),
    )


def score_by_role_counts(links: DataFrame) -> DataFrame:
    """Per role and score: link rows, distinct managers and distinct (file, record) pairs.

    The links are read once: each row yields a manager key and a record key,
    reduced together to distinct keys with their row counts (combined
    map-side); a second, small aggregate counts them per role and score.
    """
    keys = links.select(
        "sellerORowner",
        "Scoring",
        F.inline(
            F.array(
                F.struct(
                    F.lit("m").alias("kind"),
                    F.col("obs_manager").alias("manager"),
                    F.lit(None).cast("string").alias("file"),
                    F.lit(None).cast("bigint").alias("record"),
                ),
                F.struct(
                    F.lit("r").alias("kind"),
                    F.lit(None).cast("bigint").alias("manager"),
                    F.col("source_file").alias("file"),
                    F.col("record_number").alias("record"),
                ),
            )
        ),
    )
    per_key = keys.groupBy("sellerORowner", "Scoring", "kind", "manager", "file", "record").agg(F.count(F.lit(1)).alias("n"))
    is_manager = F.col("kind") == "m"
    return per_key.groupBy("sellerORowner", "Scoring").agg(
        F.sum(F.when(is_manager, F.col("n"))).alias("link_rows"),
        F.count(F.when(is_manager, F.col("manager"))).alias("managers"),
        F.count(F.when(~is_manager, F.lit(1))).alias("records"),
    )


def approx_links_per_manager_quantiles(links: DataFrame, levels=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of links per manager; the 1.0 level is the exact maximum."""
    per_manager = links.groupBy("obs_manager").agg(F.count(F.lit(1)).alias("links"))
    inner = [lv for lv in levels if lv < 1.0]
    q = per_manager.agg(
        F.percentile_approx("links", inner, accuracy).alias("q"),
        F.max("links").alias("mx"),
    )
    pairs = [F.struct(F.lit(float(lv)).alias("level"), F.get(F.col("q"), i).alias("links")) for i, lv in enumerate(inner)]
    if 1.0 in levels:
        pairs.append(F.struct(F.lit(1.0).alias("level"), F.col("mx").alias("links")))
    return q.select(F.inline(F.array(*pairs))).select("level", F.col("links").cast("bigint").alias("links"))


def ambiguous_records(links: DataFrame) -> DataFrame:
    """Parties that match two or more managers exactly on all three names."""
    return (
        links.filter(F.col("Scoring") == 1)
        .select("source_file", "record_number", "sellerORowner", "obs_manager")
        .distinct()
        .groupBy("source_file", "record_number", "sellerORowner")
        .agg(F.count("obs_manager").cast("int").alias("managers"), F.array_sort(F.collect_list("obs_manager")).alias("obs_managers"))
        .filter(F.col("managers") >= 2)
    )


def matched_name_pairs(links: DataFrame) -> DataFrame:
    """Distinct (roster name, seller name) pairs among first-and-last-name seller matches."""
    return (
        links.filter((F.col("sellerORowner") == "seller") & (F.col("Scoring") <= 2))
        .select("managername", "total_name")
        .distinct()
    )


def sorted_links(parties: DataFrame, roster: DataFrame) -> DataFrame:
    """Links ordered by file, manager (nulls last), record and role; a total order."""
    return link_parties_in_order(parties, roster).select(
        "source_file", "obs_manager", "record_number", "sellerORowner", "Scoring", "managername", "total_name", "file_name"
    )


def index_within_groups(df: DataFrame, group: str, order: list[str], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2 ... within each ``group`` in ``order``, without one task per group.

    Rows are range-partitioned on ``(group, *order)``, so a group larger than a task is
    split over consecutive partitions, and sorted there.  A row's place in its partition,
    less that of the first row of its group, numbers it within the partition; a small table
    with one row per partition and group adds the rows of the group in earlier partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
    # Stored once: the places must be the same for the rows and their offsets.  Sorted rows take little space.
    placed = written(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)  # the id holds the partition above 33 bits
    slices = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_group", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = placed[group].eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return placed.join(broadcast_if_small(written(offsets)), same).select(*df.columns, (F.col("_place") + F.col("_offset")).alias(name))


def numbered_links(links: DataFrame) -> DataFrame:
    """Each shard's links numbered from 0 by manager, record and role."""
    core = links.select("obs_manager", "record_number", "sellerORowner", "source_file", "Scoring")
    return index_within_groups(core, "source_file", ["obs_manager", "record_number", "sellerORowner"])
