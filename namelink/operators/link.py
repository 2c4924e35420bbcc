"""The surname join between roster managers and deed parties, and match grading.

Join strategy.  The roster is the small side.  Its size is measured (a row count
on the small side, times a per-row byte estimate) and it is broadcast only when
that bound is under ``broadcast_limit_bytes``; a broadcast hash join streams the
party rows where they lie, so a surname shared by a large share of all deeds
never concentrates in one task.  Above the limit the join is a shuffle join on
``(surname, salt)``: surnames whose party count exceeds a hot-key threshold are
spread over several salt buckets on the party side and the matching roster rows
are replicated once per bucket, which keeps the result exact while splitting the
hot keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.session import written

LINK_COLUMNS = (
    "obs_manager",
    "managername",
    "lastname_only",
    "fund_state",
    "managerfirstname",
    "managermiddlename",
    "managerlastname",
    "record_number",
    "last_name",
    "first_name",
    "mid_name",
    "total_name",
    "Scoring",
    "sellerORowner",
    "source_file",
    "file_name",
)

# Conservative per-row size of a parsed roster row, used to bound the broadcast.
ROSTER_ROW_BYTES = 256
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# In the shuffle join, at most this many party rows of one surname go to one salt bucket (one task).
DEFAULT_HOT_THRESHOLD = 1_000_000


def score(first_equal: Column, middle_equal: Column) -> Column:
    """1 when first and middle names agree, 2 when only the first does, else 3 (null never agrees)."""
    return F.when(first_equal & middle_equal, 1).when(first_equal, 2).otherwise(3).cast("int")


def joinable_parties(parties: DataFrame) -> DataFrame:
    """Parties with a usable surname: neither null nor ''."""
    return parties.filter(F.col("last_name").isNotNull() & (F.col("last_name") != ""))


def fits_broadcast(small: DataFrame, row_bytes: int = ROSTER_ROW_BYTES, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Measure the small side and decide whether broadcasting it is safe."""
    if limit <= 0:
        return False
    return small.count() * row_bytes <= limit


def broadcast_if_small(small: DataFrame, row_bytes: int = ROSTER_ROW_BYTES, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when its measured size is under ``limit``, else as it is."""
    return F.broadcast(small) if fits_broadcast(small, row_bytes, limit) else small


def hot_keys(parties: DataFrame, key: str, threshold: int) -> dict[str, int]:
    """Surnames with more than ``threshold`` parties, with the number of salt buckets each needs.

    The per-key counts are a partial aggregate (combined map-side); only keys
    above the threshold reach the driver, and there are at most
    ``total / threshold`` of them.
    """
    rows = (
        parties.groupBy(key)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    return {r[key]: int(-(-r["count"] // threshold)) for r in rows}


# Party and roster columns that can agree, surname first.
JOIN_NAMES = (("last_name", "managerlastname"), ("first_name", "managerfirstname"), ("mid_name", "managermiddlename"))


def same_names(parties: DataFrame, roster: DataFrame, names: int) -> Column:
    """Equality of the first ``names`` pairs of ``JOIN_NAMES``."""
    return reduce(and_, (parties[p] == roster[r] for p, r in JOIN_NAMES[:names]))


def salted_join(parties: DataFrame, roster: DataFrame, hot: dict[str, int], party_id: list[str], names: int = 1) -> DataFrame:
    """Exact equi-join on surname with hot surnames split over salt buckets."""
    spark = parties.sparkSession
    if hot:
        buckets = spark.createDataFrame(list(hot.items()), "last_name string, buckets int")
        buckets = F.broadcast(buckets)
        p = parties.join(buckets, "last_name", "left").withColumn(
            "_salt",
            F.when(
                F.col("buckets").isNotNull(),
                F.pmod(F.xxhash64(*party_id), F.col("buckets")),
            ).otherwise(F.lit(0)).cast("int"),
        ).drop("buckets")
        r = (
            roster.join(buckets.withColumnRenamed("last_name", "managerlastname"), "managerlastname", "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)))
            .drop("buckets")
        )
    else:
        p = parties.withColumn("_salt", F.lit(0))
        r = roster.withColumn("_salt", F.lit(0))
    cond = same_names(p, r, names) & (p["_salt"] == r["_salt"])
    return p.join(r, cond, "inner").drop(p["_salt"]).drop(r["_salt"])


def surname_join(
    parties: DataFrame,
    roster: DataFrame,
    names: int = 1,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    together: str | None = None,
) -> DataFrame:
    """Inner join of parties to roster managers on their first ``names`` names in ``JOIN_NAMES``.

    These are the surname, then the first, then the middle name, each exactly equal.

    In the shuffle join a surname with more than ``hot_threshold`` parties is
    split into buckets of about that many rows, so the bound is on the work of
    one task, whatever the size of the table.

    Pairs equal in the party column ``together`` come out in few partitions.  Where the
    roster is broadcast, parties are moved for this and not the pairs, which outnumber them.
    """
    parties = joinable_parties(parties)
    if fits_broadcast(roster, limit=broadcast_limit):
        if together:
            surnames = F.broadcast(roster.select(F.col("managerlastname").alias("last_name")))
            parties = parties.join(surnames, "last_name", "left_semi").hint("rebalance", together)
        return parties.join(F.broadcast(roster), same_names(parties, roster, names), "inner")
    hot = hot_keys(parties, "last_name", hot_threshold)
    pairs = salted_join(parties, roster, hot, ["source_file", "record_number", "role"], names=names)
    return pairs.hint("rebalance", together) if together else pairs


def grade_links(pairs: DataFrame) -> DataFrame:
    """Add ``Scoring`` and shape the pairs as link rows."""
    first_equal = F.col("first_name") == F.col("managerfirstname")
    middle_equal = F.col("mid_name") == F.col("managermiddlename")
    return pairs.withColumn("Scoring", score(first_equal, middle_equal)).withColumnRenamed(
        "role", "sellerORowner"
    ).select(*LINK_COLUMNS)


def link_parties(parties: DataFrame, roster: DataFrame, **join_options) -> DataFrame:
    """Every party sharing a roster manager's surname, graded 1 to 3.

    Rows are unique without a final distinct: the roster is distinct on
    ``obs_manager`` and a party is unique on ``(source_file, record_number, role)``
    after per-shard deduplication, so no extra shuffle is spent on it.
    """
    return grade_links(surname_join(parties, roster, **join_options))


# Ranges of managers that a shard's links can be dealt by, and the links aimed at in one of them.
MANAGER_RANGES = 256
RANGE_LINKS = 1 << 19


def link_parties_in_order(parties: DataFrame, roster: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, range_links: int = RANGE_LINKS) -> DataFrame:
    """The rows of :func:`link_parties` in order of file, manager (nulls last), record and role.

    Links far outnumber parties, so parties are put in place and the links are made there.
    A shard with many links is split by ranges of managers, and a party goes to each range
    that holds a manager of its surname.
    """
    order = ("source_file", F.asc_nulls_last("obs_manager"), "record_number", "sellerORowner")
    if not fits_broadcast(roster, limit=broadcast_limit):
        return link_parties(parties, roster, broadcast_limit=broadcast_limit).orderBy(*order)
    bounds = sorted(set(roster.approxQuantile("obs_manager", [i / MANAGER_RANGES for i in range(1, MANAGER_RANGES)], 0.001)))
    above = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("obs_manager")))
    managers = roster.withColumn("_at", F.when(F.col("obs_manager").isNull(), len(bounds)).otherwise(above) / (len(bounds) + 1))
    surnames = F.broadcast(managers.groupBy(F.col("managerlastname").alias("last_name")).agg(F.collect_list("_at").alias("_ats")))

    known = written(joinable_parties(parties).join(surnames, "last_name").withColumn("_links", F.size("_ats")).drop("_ats"))
    shards = written(known.groupBy(F.col("source_file").alias("_shard")).agg(F.ceil(F.sum("_links") / range_links).alias("_ranges")))
    ranges = shards.agg(F.sum("_ranges")).first()[0] or 1
    partitions = max(int(parties.sparkSession.conf.get("spark.sql.shuffle.partitions")), ranges)
    placed = known.join(broadcast_if_small(shards), known["source_file"].eqNullSafe(F.col("_shard"))).join(surnames, "last_name")
    place = F.array_distinct(F.transform("_ats", lambda at: F.floor(at * F.col("_ranges"))))
    placed = placed.withColumn("_range", F.explode(place)).drop("_ats", "_links", "_shard").repartitionByRange(partitions, "source_file", "_range")
    here = same_names(placed, managers, 1) & (F.floor(F.col("_at") * F.col("_ranges")) == F.col("_range"))
    return grade_links(placed.join(F.broadcast(managers), here)).sortWithinPartitions(*order)
