"""Parties whose surname is one typing error away from a roster manager's.

Every surname is indexed under itself and under each form it takes when one letter is left
out.  Two surnames that differ by one inserted, deleted or replaced letter share such a form,
wherever the error is, so an equality join on it finds them all; the edit distance then
decides.  First names must be equal and are part of the join key.

The party side streams past the index where it lies, after a first join has dropped the
parties whose first name no manager has.  Only a roster too large to broadcast is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import strip_ws
from namelink.operators.link import DEFAULT_BROADCAST_LIMIT, broadcast_if_small

# An index row holds two names, a form of the surname and the manager's number.
INDEX_ROW_BYTES = 256


def plain(name: str) -> Column:
    """A name in upper case without surrounding white space."""
    return strip_ws(F.upper(name))


def one_letter_forms(name: str) -> Column:
    """The name itself and all texts that leave out one of its letters, each once."""
    c = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), shorter))


def misspelt_links(parties: DataFrame, roster: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Pairs with equal first names and surnames at ``distance`` 0 or 1, except exactly equal surnames.

    Names are compared in upper case without surrounding white space; blank names match
    nothing.  Distance 0 means that only case or outer white space differ.
    """
    index = roster.select("obs_manager", "managerlastname", plain("managerlastname").alias("_surname"), plain("managerfirstname").alias("_first"))
    index = index.where("_surname != '' and _first != ''").withColumn("_forms", one_letter_forms("_surname"))
    first_names = broadcast_if_small(index.select("_first").distinct(), limit=broadcast_limit)
    named = parties.select("source_file", "record_number", "role", "last_name", "first_name", plain("last_name").alias("_last"), plain("first_name").alias("_first"))
    named = named.where("_last != ''").join(first_names, "_first", "left_semi").withColumn("_own", one_letter_forms("_last"))
    index = broadcast_if_small(index.select("*", F.explode("_forms").alias("_form")), INDEX_ROW_BYTES, broadcast_limit)
    pairs = named.select("*", F.explode("_own").alias("_form")).join(index, ["_first", "_form"])
    distance = F.levenshtein("_last", "_surname", 1)
    # A pair can share several forms; it counts at the first.
    pairs = pairs.where((F.col("last_name") != F.col("managerlastname")) & (distance >= 0) & (F.array_intersect("_own", "_forms")[0] == F.col("_form")))
    return pairs.select("obs_manager", "source_file", "record_number", F.col("role").alias("sellerORowner"), "managerlastname", "last_name", "first_name", distance.alias("distance"))
