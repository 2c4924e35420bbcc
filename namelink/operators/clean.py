"""Roster and deed cleaning: distinct roster, organisation filters, deed conforming and
per-shard deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import flagged_name_parts, roster_name_parts
from namelink.functions.text import any_marker, digit_tag
from namelink.operators import rules


def distinct_roster(roster: DataFrame) -> DataFrame:
    """One row per distinct roster row; rows pasted twice appear once."""
    return roster.distinct()


def is_person_name(
    markers: Iterable[str] = rules.ROSTER_ORG_MARKERS,
    placeholders: Iterable[str] = rules.ROSTER_PLACEHOLDERS,
) -> Column:
    """A roster name that is not null, not a placeholder and holds no organisation marker."""
    name = F.col("managername")
    return name.isNotNull() & ~name.isin(*placeholders) & ~any_marker(name, markers, "contains")


def drop_roster_orgs(
    roster: DataFrame,
    markers: Iterable[str] = rules.ROSTER_ORG_MARKERS,
    placeholders: Iterable[str] = rules.ROSTER_PLACEHOLDERS,
) -> DataFrame:
    """Keep people: a name that is not null, not a placeholder and holds no marker."""
    return roster.filter(is_person_name(markers, placeholders))


def clean_roster(roster: DataFrame) -> DataFrame:
    return drop_roster_orgs(distinct_roster(roster))


def parse_roster_names(clean: DataFrame) -> DataFrame:
    """Add managerfirstname, managermiddlename, managerlastname by the positional rules."""
    return clean.withColumns(roster_name_parts("managername"))


def flagged_roster(roster: DataFrame, suffixes: Iterable[str] = rules.ROSTER_ORG_SUFFIXES_VECTOR) -> DataFrame:
    """Distinct roster rows with a name that does not end in an organisation suffix."""
    name = F.col("managername")
    return distinct_roster(roster).filter(name.isNotNull() & ~any_marker(name, suffixes, "endswith"))


def parse_flagged_roster_names(roster: DataFrame) -> DataFrame:
    """Name parts by the ``lastname_only`` flag, as the vector matcher prepares its roster."""
    parts = flagged_name_parts("managername", "lastname_only")
    return flagged_roster(roster).select(
        "obs_manager",
        "managername",
        "lastname_only",
        parts["managerfirstname"].alias("managerfirstname"),
        parts["managermiddlename"].alias("managermiddlename"),
        parts["managerlastname"].alias("managerlastname"),
    )


CONFORMED_COLUMNS = (
    "record_number",
    "sellerlastname",
    "sellerfirstname",
    "sellername1",
    "sellername2",
    "owner1lastname",
    "owner1firstnamemi",
    "owner2lastname",
    "owner2firstnamemi",
    "source_file",
    "source_row",
    "file_name",
)


def conform_deeds(deeds: DataFrame) -> DataFrame:
    """Drop the vendor flags, rename the owner-1 columns and add the digit tag ``file_name``."""
    return (
        deeds.drop(*rules.DISCARDED_DEED_COLUMNS)
        .withColumnsRenamed(rules.OWNER1_RENAMES)
        .withColumn("file_name", digit_tag("source_file"))
        .select(*CONFORMED_COLUMNS)
    )


def dedup_per_shard(conformed: DataFrame, keys: Iterable[str] = rules.NAME_COLUMNS) -> DataFrame:
    """Within each shard file keep the row with the smallest ``source_row`` per name combination.

    Written as a grouped ``min``/``min_by`` on ``source_row`` rather than a ranking
    window: both are fixed-width hash aggregates that combine map-side, so a name
    combination repeated across a large share of the table is collapsed before
    the shuffle instead of landing whole in one task.  Null keys group together;
    '' and null stay different.  Rows sharing a file's ``source_row`` are exact
    copies, so the kept record number is unambiguous.
    """
    keys = list(keys)
    return (
        conformed.groupBy("source_file", *keys)
        .agg(
            F.min_by("record_number", "source_row").alias("record_number"),
            F.min("source_row").alias("source_row"),
        )
        .withColumn("file_name", digit_tag("source_file"))
        .select(*CONFORMED_COLUMNS)
    )
