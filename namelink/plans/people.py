"""Jobs that look beyond the surname join: misspelt and hidden names, namesakes, chance, and
the list of deeds that may belong to each manager.  Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import strip_ws
from namelink.operators import graph, hidden_names, link, misspelt, parties
from namelink.plans import linkage
from namelink.session import written, scratch_dir
from namelink.sources import releases


def _parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parties.extract_parties(linkage.dedup_deeds_per_shard(spark, tables_dir))


def link_misspelt_surnames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deed parties whose first name is a manager's and whose surname is one typing error away."""
    return misspelt.misspelt_links(_parties(spark, tables_dir), linkage.parse_roster_names(spark, tables_dir))


def link_named_organisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deeds of trusts and companies that carry a manager's surname."""
    return hidden_names.organisation_links(linkage.dedup_deeds_per_shard(spark, tables_dir), linkage.parse_roster_names(spark, tables_dir))


def link_co_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deeds that name a manager as second seller or after an '&'."""
    return hidden_names.co_seller_links(linkage.dedup_deeds_per_shard(spark, tables_dir), linkage.parse_roster_names(spark, tables_dir))


def split_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manager's name-matched deeds, grouped by the people who appear on them together."""
    return graph.split_namesakes(linkage.first_last_matches(spark, tables_dir), _parties(spark, tables_dir))


def expected_chance_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manager's matches on first and last name beside the number that chance alone would give.

    ``expected`` is the number of parties with the surname times that with the first name,
    over all parties.  The parties are counted once, by pair of names; what follows works on
    these counts.
    """
    named = link.joinable_parties(_parties(spark, tables_dir))
    pairs = written(named.groupBy("last_name", "first_name").agg(F.count("*").alias("n")))
    managers = linkage.parse_roster_names(spark, tables_dir).select("obs_manager", "managername", "managerlastname", "managerfirstname")

    def counted(names: dict[str, str], alias: str) -> DataFrame:
        """The managers' distinct names with the number of parties that carry them."""
        wanted = managers.select(*(F.col(m).alias(p) for p, m in names.items())).distinct()
        found = pairs.join(link.broadcast_if_small(wanted), list(names)).groupBy(*names).agg(F.sum("n").alias(alias))
        return found.withColumnsRenamed(names)

    last, first = {"last_name": "managerlastname"}, {"first_name": "managerfirstname"}
    for names, alias in ((last | first, "matches"), (last, "surname_parties"), (first, "first_name_parties")):
        managers = managers.join(counted(names, alias), list(names.values()), "left").withColumn(alias, F.coalesce(alias, F.lit(0)))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    expected = F.col("surname_parties") * F.col("first_name_parties") / F.lit(float(max(total, 1)))
    return managers.select("obs_manager", "managername", "matches", "surname_parties", "first_name_parties", expected.alias("expected"))


# The kinds of match, best first.
MATCH_TYPES = ("full", "initial", "no_middle")


def _middle_match(manager: str, party: str) -> Column:
    """How well two middle names agree, as a position in ``MATCH_TYPES``; null if they contradict each other."""
    a, b = (strip_ws(F.replace(F.coalesce(c, F.lit("")), F.lit("."), F.lit(""))) for c in (manager, party))
    return F.when((a == "") | (b == ""), 2).when(a == b, 0).when(F.left(a, F.lit(1)) == F.left(b, F.lit(1)), 1)


def possible_deeds(links: DataFrame) -> DataFrame:
    """One row per manager and deed from matches on last and first name, with the best match type."""
    names = F.array_join(F.filter(F.array("first_name", "mid_name", "last_name"), lambda n: n != ""), " ")
    graded = links.where("managerfirstname != ''").withColumn("_type", _middle_match("managermiddlename", "mid_name")).where("_type is not null")
    grouped = graded.groupBy("obs_manager", "managername", "source_file", "record_number").agg(
        F.min("_type").alias("_type"), F.array_sort(F.collect_set("sellerORowner")).alias("roles"), F.array_sort(F.collect_set(names)).alias("matched_names")
    )
    kind = F.element_at(F.lit(list(MATCH_TYPES)), F.col("_type") + 1)
    return grouped.select("obs_manager", "managername", "source_file", "record_number", kind.alias("match_type"), "roles", "matched_names")


def potential_manager_deeds(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """For every manager the deeds that may be theirs; managers without any have one row of type 'none'.

    The list is published in ``folder`` and returned as its readers find it.  A further run
    replaces it for them.
    """
    folder = folder or scratch_dir(spark, "manager-deeds")
    releases.check_apart(folder, tables_dir)
    managers = linkage.parse_roster_names(spark, tables_dir).select("obs_manager", "managername")

    def write(target: str) -> None:
        matched = releases.saved(spark, target, "deeds", possible_deeds(linkage.first_last_matches(spark, tables_dir)))
        rest = managers.join(matched.select("obs_manager").distinct(), "obs_manager", "left_anti")
        none = rest.select("*", F.lit(None).alias("source_file"), F.lit(None).alias("record_number"), F.lit("none").alias("match_type"), F.array().alias("roles"), F.array().alias("matched_names"))
        none = none.select(*(F.col(f.name).cast(f.dataType) for f in matched.schema))
        none.write.mode("append").parquet(os.path.join(target, "deeds"))

    return releases.read(spark, folder, "deeds", releases.publish(spark, folder, write))
