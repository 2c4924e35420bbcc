"""Linkage jobs: the scored (flagship) and strict roster-to-deed linkage and their inputs.

Each public job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
Parquet tables ``roster``, ``deeds``, ``shard_manifest`` and ``word_vectors``.
The ``*_from`` variants take DataFrames so the same logic serves batch jobs,
streaming micro-batches and shard upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import clean, link, parties
from namelink.sources import tables


# --- roster -----------------------------------------------------------------


def ingest_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster sheet, required columns validated, one row per distinct row."""
    return clean.distinct_roster(tables.read_roster_table(spark, tables_dir))


def clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_roster(tables.read_roster_table(spark, tables_dir))


def parsed_roster_from(roster: DataFrame) -> DataFrame:
    return clean.parse_roster_names(clean.clean_roster(roster))


def parse_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_roster_from(tables.read_roster_table(spark, tables_dir))


def parse_flagged_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_flagged_roster_names(tables.read_roster_table(spark, tables_dir))


# --- deeds ------------------------------------------------------------------


def ingest_deed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shard row, conformed and tagged with file, row position and digit tag."""
    return clean.conform_deeds(tables.read_deeds(spark, tables_dir))


def deduped_from(deeds: DataFrame) -> DataFrame:
    return clean.dedup_per_shard(clean.conform_deeds(deeds))


def dedup_deeds_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_from(tables.read_deeds(spark, tables_dir))


def seller_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parties.seller_parties(dedup_deeds_per_shard(spark, tables_dir))


def seller_parties_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parties.seller_parties(dedup_deeds_per_shard(spark, tables_dir), parties.STRICT_SELLERS)


def owner_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parties.owner_parties(dedup_deeds_per_shard(spark, tables_dir))


def second_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parties.second_sellers(dedup_deeds_per_shard(spark, tables_dir))


# --- linkage ----------------------------------------------------------------


def link_scored_from(roster: DataFrame, deeds: DataFrame, **join_options) -> DataFrame:
    """Graded surname candidates for sellers and both owners of every shard."""
    found = parties.extract_parties(deduped_from(deeds))
    return link.link_parties(found, parsed_roster_from(roster), **join_options)


def link_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every roster manager against every deed party sharing the surname, graded 1-3."""
    return link_scored_from(tables.read_roster_table(spark, tables_dir), tables.read_deeds(spark, tables_dir))


def link_strict_from(roster: DataFrame, deeds: DataFrame, skip_files: DataFrame | None = None, **join_options) -> DataFrame:
    """Exact first + middle + last matches under the strict seller rules.

    ``skip_files`` (one ``source_file`` column) lists shards to leave out whole;
    they are removed with an anti join before any row of them is used.
    """
    if skip_files is not None:
        deeds = deeds.join(skip_files, "source_file", "left_anti")
    found = parties.extract_parties(deduped_from(deeds), parties.STRICT_SELLERS)
    return link.link_parties(found, parsed_roster_from(roster), names=3, **join_options).drop("Scoring")


def first_last_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored links whose first name agrees as well as the surname (scores 1 and 2)."""
    roster, deeds = tables.read_roster_table(spark, tables_dir), tables.read_deeds(spark, tables_dir)
    return link_scored_from(roster, deeds, names=2).drop("lastname_only", "fund_state")
