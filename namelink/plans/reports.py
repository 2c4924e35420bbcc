"""Report jobs over the linkage tables.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.operators import clean, graph, link, parties, reports, shards
from namelink.plans import linkage
from namelink.sources import tables


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.link_scored(spark, tables_dir)


def match_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_funnel(_links(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_histogram(_links(spark, tables_dir), role="owner2")


def link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.link_coverage(_links(spark, tables_dir))


def approx_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_link_coverage(_links(spark, tables_dir))


def approx_links_per_manager_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_links_per_manager_quantiles(_links(spark, tables_dir))


def managers_per_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.managers_per_tier(_links(spark, tables_dir))


def managers_by_file_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.managers_by_file_and_score(_links(spark, tables_dir))


def managers_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.managers_by_score(_links(spark, tables_dir))


def links_with_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.links_with_group_count(_links(spark, tables_dir))


def numbered_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.numbered_links(_links(spark, tables_dir))


def sorted_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = parties.extract_parties(linkage.dedup_deeds_per_shard(spark, tables_dir))
    return reports.sorted_links(found, linkage.parse_roster_names(spark, tables_dir))


def manager_best_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.manager_best_score(_links(spark, tables_dir))


def score_by_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_by_role_counts(_links(spark, tables_dir))


def ambiguous_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ambiguous_records(_links(spark, tables_dir))


def matched_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.matched_name_pairs(_links(spark, tables_dir))


def managers_without_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned roster managers with no candidate deed, and why."""
    roster = linkage.parse_roster_names(spark, tables_dir)
    linked = _links(spark, tables_dir).select("obs_manager").distinct()
    return roster.join(linked, "obs_manager", "left_anti").select(
        "obs_manager",
        "managername",
        "managerlastname",
        F.when(F.col("managerlastname") == "", "blank_surname").otherwise("no_surname_match").alias("reason"),
    )


def candidate_volume_by_surname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster surname: parties x roster rows, the size of the surname join before it runs."""
    deduped = linkage.dedup_deeds_per_shard(spark, tables_dir)
    party_counts = (
        link.joinable_parties(parties.extract_parties(deduped))
        .groupBy(F.col("last_name").alias("surname"))
        .agg(F.count(F.lit(1)).alias("party_rows"))
    )
    roster_counts = (
        linkage.parse_roster_names(spark, tables_dir)
        .groupBy(F.col("managerlastname").alias("surname"))
        .agg(F.count(F.lit(1)).alias("roster_rows"))
    )
    return party_counts.join(roster_counts, "surname").withColumn(
        "candidate_pairs", F.col("party_rows") * F.col("roster_rows")
    )


def top_surnames_by_candidates(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` surnames with the most candidate pairs: the hot keys of the surname join."""
    top = candidate_volume_by_surname(spark, tables_dir).orderBy(F.desc("candidate_pairs"), "surname").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("candidate_pairs"), "surname"))
    return top.select(rank.cast("int").alias("rank"), "surname", "party_rows", "roster_rows", "candidate_pairs")


def full_name_matches_on(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """Roster managers whose full name text equals a deed seller column exactly."""
    roster = linkage.parse_roster_names(spark, tables_dir).select("obs_manager", "managername")
    deeds = linkage.dedup_deeds_per_shard(spark, tables_dir).select("record_number", "source_file", column)
    cond = deeds[column] == roster["managername"]
    if link.fits_broadcast(roster):
        roster = F.broadcast(roster)
    return deeds.join(roster, cond).select("obs_manager", "managername", "record_number", "source_file")


def full_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_name_matches_on(spark, tables_dir, "sellername1")


def full_name_matches_seller2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_name_matches_on(spark, tables_dir, "sellername2")


def roster_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different managers whose parsed names coincide."""
    parts = ["managerfirstname", "managermiddlename", "managerlastname"]
    return (
        linkage.parse_roster_names(spark, tables_dir)
        .select(*parts, "obs_manager")
        .distinct()
        .groupBy(*parts)
        .agg(F.count("obs_manager").cast("int").alias("managers"), F.array_sort(F.collect_list("obs_manager")).alias("obs_managers"))
        .filter(F.col("managers") >= 2)
    )


def collapse_rare_values_of(df: DataFrame, key: str, column: str, share: float = 0.5) -> DataFrame:
    """Replace values of ``column`` held by at most ``share`` of the non-null rows with 'other'."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    # The total is one number; at most 1 / share values can exceed the share, so the kept set is bounded.
    total = counts.agg(F.sum("_n")).first()[0] or 0
    kept = counts.filter(F.col("_n") > F.lit(share) * F.lit(total)).select(F.col(column).alias("_kept"))
    return df.join(F.broadcast(kept), df[column] == kept["_kept"], "left").select(
        key,
        column,
        F.when(F.col(column).isNull(), F.lit(None).cast("string"))
        .when(F.col("_kept").isNotNull(), F.col(column))
        .otherwise(F.lit("other"))
        .alias(f"{column}_collapsed"),
    )


def collapse_rare_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_rare_values_of(linkage.ingest_roster(spark, tables_dir), "obs_manager", "fund_state", 0.5)


def quarantine_bad_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.quarantine_bad_shards(tables.read_manifest(spark, tables_dir), tables.read_deeds(spark, tables_dir))


def shard_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.shard_arrival_lateness(tables.read_manifest(spark, tables_dir))


def shard_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.shard_overlap(linkage.dedup_deeds_per_shard(spark, tables_dir))


def file_tag_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.file_tag_collisions(tables.read_deeds(spark, tables_dir))


def blank_vs_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.blank_vs_null_profile(tables.read_deeds(spark, tables_dir))


def seller_name_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.seller_name_disagreements(linkage.dedup_deeds_per_shard(spark, tables_dir))


def _skipped_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards that fail validation; the manifest's row count bounds them, so that is what is measured before broadcasting."""
    skipped = quarantine_bad_shards(spark, tables_dir).select("source_file").distinct()
    return F.broadcast(skipped) if link.fits_broadcast(tables.read_manifest(spark, tables_dir).select("source_file")) else skipped


def link_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict linkage with shards that fail validation skipped whole."""
    skipped = _skipped_shards(spark, tables_dir)
    return linkage.link_strict_from(
        tables.read_roster_table(spark, tables_dir), tables.read_deeds(spark, tables_dir), skip_files=skipped
    )


def strict_vs_scored_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in only one of the scored (score 1) and strict results, with the cause."""
    key = ["obs_manager", "source_file", "record_number", "sellerORowner"]
    scored = _links(spark, tables_dir).filter(F.col("Scoring") == 1).select(*key, F.lit(True).alias("_s"))
    strict = link_strict(spark, tables_dir).select(*key, F.lit(True).alias("_t"))
    skipped = _skipped_shards(spark, tables_dir)
    gap = scored.join(strict, key, "full_outer").filter(F.col("_s").isNull() | F.col("_t").isNull())
    side = F.when(F.col("_t").isNull(), "scored_only").otherwise("strict_only")
    cause = (
        F.when(F.col("_t").isNotNull(), "unexplained")
        .when(F.col("_q").isNotNull(), "skipped_shard")
        .otherwise("seller_filter")
    )
    return gap.join(skipped.withColumn("_q", F.lit(True)), "source_file", "left").select(
        *key, side.alias("side"), cause.alias("cause")
    )


def _stage_rows(counts: DataFrame, stages: dict[str, int]) -> DataFrame:
    """One-row ``counts`` (a column per stage) as ``(stage, rows, columns)`` rows."""
    cells = [
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("rows"), F.lit(width).cast("int").alias("columns"))
        for name, width in stages.items()
    ]
    return counts.select(F.inline(F.array(*cells)))


def stage_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every cleaning and matching stage of the scored linkage.

    Each table is aggregated once: the distinct roster gives both roster stages,
    and the deduplicated deeds give the dedup count and each role's kept parties
    (counted with the same keep rules the party extraction applies).
    """
    raw_roster = tables.read_roster_table(spark, tables_dir)
    raw_deeds = tables.read_deeds(spark, tables_dir)
    distinct_roster = linkage.ingest_roster(spark, tables_dir)
    deduped = linkage.dedup_deeds_per_shard(spark, tables_dir)
    links = _links(spark, tables_dir)
    party_width = len(linkage.owner_parties(spark, tables_dir).columns)
    one = F.count(F.lit(1))
    parts = [
        _stage_rows(raw_roster.agg(one.alias("roster")), {"roster": len(raw_roster.columns)}),
        _stage_rows(
            distinct_roster.agg(one.alias("roster_distinct"), F.count_if(clean.is_person_name()).alias("roster_clean")),
            {"roster_distinct": len(distinct_roster.columns), "roster_clean": len(distinct_roster.columns)},
        ),
        _stage_rows(raw_deeds.agg(one.alias("deeds")), {"deeds": len(raw_deeds.columns)}),
        _stage_rows(
            deduped.agg(
                one.alias("deeds_dedup"),
                F.count_if(parties.seller_keep()).alias("sellers"),
                F.count_if(parties.owner_keep(1)).alias("owner1"),
                F.count_if(parties.owner_keep(2)).alias("owner2"),
            ),
            {
                "deeds_dedup": len(deduped.columns),
                "sellers": len(linkage.seller_parties(spark, tables_dir).columns),
                "owner1": party_width,
                "owner2": party_width,
            },
        ),
        _stage_rows(links.agg(one.alias("links")), {"links": len(links.columns)}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manager_record_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managers grouped into components connected through first-and-last-name party matches."""
    return graph.manager_record_components(_links(spark, tables_dir))
