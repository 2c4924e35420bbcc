"""Connected components, and what is grouped by them.

``connected_components`` alternates two steps until every component is a star around its
smallest node.  In the first, every node hands its larger neighbours to the smallest node
it knows; in the second, its smaller ones.  Chains fold up quickly, so the number of rounds
grows with the logarithm of the longest chain, not with its length.  Every round is
written to the session's checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the last round.

Groups of any size enter the graph as stars: each member is tied to the group's smallest,
so a group adds as many edges as it has members, not their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.link import broadcast_if_small, joinable_parties
from namelink.session import written


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """``high, low``: every member of a group with the group's smallest one.

    A group that holds a large share of all rows meets its one smallest member in a join that
    adaptive execution can split over tasks.
    """
    least = members.groupBy(*group).agg(F.min(node).alias("low"), F.max(node).alias("_most")).where("low < _most").drop("_most")
    return members.join(least, group).select(F.col(node).alias("high"), "low").where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``high, low`` (high > low); component is its smallest node."""
    edges = written(edges)
    while True:
        linked = edges.select(F.col("low").alias("high")).intersect(edges.select("high"))
        several = edges.groupBy("high").agg(F.min("low").alias("_a"), F.max("low").alias("_b")).where("_a < _b").select("high")
        if linked.unionByName(several).isEmpty():
            break
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        edges = written(both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        handed = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = written(handed.unionByName(least.withColumnRenamed("least", "low")).distinct())
    centres = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres.withColumn("component", F.col("node")))


def manager_record_components(links: DataFrame) -> DataFrame:
    """Managers joined through parties that match them on first and last name (scores 1, 2)."""
    matched = written(links.where("Scoring <= 2").select("obs_manager", "source_file", "record_number", "sellerORowner").distinct())
    joined = connected_components(star_edges(matched, ["source_file", "record_number", "sellerORowner"], "obs_manager"))
    managers = matched.select("obs_manager").distinct().join(joined.withColumnRenamed("node", "obs_manager"), "obs_manager", "left")
    managers = managers.select("obs_manager", F.coalesce("component", "obs_manager").alias("component_id"))
    sizes = managers.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return managers.join(sizes, "component_id").select("obs_manager", "component_id", "component_size")


def split_namesakes(links: DataFrame, parties: DataFrame) -> DataFrame:
    """Each manager's name-matched deeds, split into likely different people.

    ``links`` are matches on last and first name, ``parties`` all named parties of all deeds.
    Two deeds of a manager belong to one person if a companion (another name, last and first)
    stands on both, or if further deeds of that manager connect them.  Returns one row per
    manager and deed with ``person_id``, the person's smallest record number, and ``deeds``,
    their number of deeds.
    """
    deed = ["source_file", "record_number"]
    matched = written(links.select("obs_manager", "managerlastname", "managerfirstname", *deed).distinct())
    named = joinable_parties(parties).where("first_name != ''").select(*deed, "last_name", "first_name")
    on_deeds = named.join(broadcast_if_small(matched), deed)
    others = on_deeds.where("last_name != managerlastname or first_name != managerfirstname")
    node = F.struct("obs_manager", *deed).alias("deed")
    companions = written(others.select("obs_manager", "last_name", "first_name", node).distinct())
    tied = connected_components(star_edges(companions, ["obs_manager", "last_name", "first_name"], "deed")).withColumnRenamed("node", "deed")
    every = matched.select("obs_manager", *deed, node).join(tied, "deed", "left").withColumn("component", F.coalesce("component", "deed"))
    people = every.groupBy("component").agg(F.min("record_number").alias("person_id"), F.count("*").alias("deeds"))
    return every.join(people, "component").select("obs_manager", *deed, "person_id", "deeds")
