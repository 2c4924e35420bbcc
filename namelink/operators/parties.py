"""Turn deduplicated deeds into party rows: the first seller, owner 1 and owner 2.

All three roles come out of one pass over the deeds as one long table
``(source_file, file_name, record_number, role, last_name, first_name, mid_name,
total_name)``, so a single surname join serves every role.  Each role carries its
own keep flag: dropping a deed's seller leaves its owners in place and the
reverse.  Marker tests are two-valued (a null name never matches a marker).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import owner_first, owner_middle, seller_middle
from namelink.functions.text import any_marker, before_first
from namelink.operators import rules


@dataclass(frozen=True)
class SellerRules:
    """Which sellers count as organisations or government bodies."""

    government_marker: str = rules.GOVERNMENT_MARKER
    sole_org_suffixes: tuple[str, ...] = rules.SOLE_ORG_SELLER_SUFFIXES
    # Strict linkage also drops a sole organisation second seller.
    sole_org_seller2_suffixes: tuple[str, ...] | None = None


SCORED_SELLERS = SellerRules()
STRICT_SELLERS = SellerRules(sole_org_seller2_suffixes=rules.SOLE_ORG_SELLER_SUFFIXES_SHORT)


def seller_passes_org_filters(r: SellerRules = SCORED_SELLERS) -> Column:
    """Every seller test except the final 'both split names null' one."""
    s1, s2 = F.col("sellername1"), F.col("sellername2")
    keep = (
        ~any_marker(s1, [r.government_marker], "contains")
        & ~(s2.isNull() & any_marker(s1, r.sole_org_suffixes, "endswith"))
        & ~F.coalesce(s1 == "", F.lit(False))
        & ~(s1.isNull() & s2.isNull())
    )
    if r.sole_org_seller2_suffixes:
        keep = keep & ~(s1.isNull() & any_marker(s2, r.sole_org_seller2_suffixes, "endswith"))
    return keep


def seller_keep(r: SellerRules = SCORED_SELLERS) -> Column:
    return seller_passes_org_filters(r) & ~(
        F.col("sellerlastname").isNull() & F.col("sellerfirstname").isNull()
    )


def owners_keep() -> Column:
    """Deed-level owner test: sole organisation owners and all-null owners are dropped."""
    o1l, o2l = F.col("owner1lastname"), F.col("owner2lastname")
    return (
        ~(o2l.isNull() & any_marker(o1l, rules.SOLE_ORG_OWNER1_MARKERS, "contains"))
        & ~(o1l.isNull() & any_marker(o2l, rules.SOLE_ORG_OWNER2_MARKERS, "contains"))
        & ~(
            o1l.isNull()
            & o2l.isNull()
            & F.col("owner1firstnamemi").isNull()
            & F.col("owner2firstnamemi").isNull()
        )
    )


def owner_keep(k: int) -> Column:
    """Owner ``k`` is kept: the deed's owners pass and the owner has a last or first name."""
    return owners_keep() & ~(F.col(f"owner{k}lastname").isNull() & F.col(f"owner{k}firstnamemi").isNull())


def _seller_struct(r: SellerRules) -> Column:
    total = before_first("sellername1", "&")
    return F.struct(
        seller_keep(r).alias("keep"),
        F.lit("seller").alias("role"),
        F.col("sellerlastname").alias("last_name"),
        F.col("sellerfirstname").alias("first_name"),
        seller_middle(total).alias("mid_name"),
        total.alias("total_name"),
    )


def _owner_struct(k: int) -> Column:
    last, given = F.col(f"owner{k}lastname"), F.col(f"owner{k}firstnamemi")
    mid = owner_middle(given)
    return F.struct(
        owner_keep(k).alias("keep"),
        F.lit(f"owner{k}").alias("role"),
        last.alias("last_name"),
        owner_first(given, mid).alias("first_name"),
        mid.alias("mid_name"),
        F.lit("").alias("total_name"),
    )


PARTY_COLUMNS = (
    "source_file",
    "file_name",
    "record_number",
    "role",
    "last_name",
    "first_name",
    "mid_name",
    "total_name",
)


def extract_parties(deduped: DataFrame, sellers: SellerRules = SCORED_SELLERS, roles=("seller", "owner1", "owner2")) -> DataFrame:
    """All kept parties of the chosen roles, one row each, from one scan of the deeds."""
    makers = {"seller": lambda: _seller_struct(sellers), "owner1": lambda: _owner_struct(1), "owner2": lambda: _owner_struct(2)}
    structs = [makers[r]() for r in roles]
    return (
        deduped.select("source_file", "file_name", "record_number", F.inline(F.array(*structs)))
        .filter("keep")
        .select(*PARTY_COLUMNS)
    )


def seller_parties(deduped: DataFrame, sellers: SellerRules = SCORED_SELLERS) -> DataFrame:
    """Cleaned first sellers with their primary name (text before '&') and middle name."""
    total = before_first("sellername1", "&")
    return deduped.filter(seller_keep(sellers)).select(
        "source_file",
        "record_number",
        F.col("sellerlastname").alias("last_name"),
        F.col("sellerfirstname").alias("first_name"),
        seller_middle(total).alias("mid_name"),
        total.alias("total_name"),
        "sellername2",
    )


def owner_parties(deduped: DataFrame) -> DataFrame:
    """Cleaned owner-1 and owner-2 parties with first and middle names."""
    return extract_parties(deduped, roles=("owner1", "owner2")).select(
        "source_file", "record_number", "role", "last_name", "first_name", "mid_name"
    )


def second_sellers(deduped: DataFrame, sellers: SellerRules = SCORED_SELLERS) -> DataFrame:
    """Rows that pass the seller organisation filters and name a second seller ('' counts)."""
    total = before_first("sellername1", "&")
    return deduped.filter(seller_passes_org_filters(sellers) & F.col("sellername2").isNotNull()).select(
        "source_file",
        "record_number",
        "sellerlastname",
        "sellerfirstname",
        total.alias("total_name"),
        seller_middle(total).alias("mid_name"),
        "sellername2",
    )
