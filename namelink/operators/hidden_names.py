"""Roster managers named where the surname join does not look.

Organisations often carry a person's name, and a deed's text can name more sellers than the
first.  Both are turned into rows with a surname, so the surname join links them: with the
roster broadcast if it is small, and with common words spread over tasks if it is not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import name_readings
from namelink.functions.text import strip_ws, ws_words
from namelink.operators import rules
from namelink.operators.link import surname_join
from namelink.operators.parties import seller_passes_org_filters

ORGANISATION_COLUMNS = ("sellername1", "sellername2", "owner1lastname", "owner2lastname")


def _before_marker(piece: Column, markers: Iterable[str]) -> Column:
    """The text before the earliest marker; null without one."""
    found = [F.nullif(F.instr(piece, m), F.lit(0)) for m in markers]
    return F.substring(piece, F.lit(1), F.least(*found, F.lit(None).cast("int")) - 1)


def organisation_links(deduped: DataFrame, roster: DataFrame, markers: Iterable[str] = rules.ROSTER_ORG_MARKERS, **join_options) -> DataFrame:
    """Managers whose surname is a word of an organisation's name.

    An organisation is a piece between '&' signs that holds a marker; its name words stand
    before the earliest one.  ``Scoring`` is 2 if the manager's first name is another of these
    words, else 3.  Equal pieces of a column count once.
    """

    def organisations(column: str) -> Column:
        pieces = F.transform(F.split(column, "&"), lambda p: F.struct(strip_ws(p).alias("organisation"), ws_words(_before_marker(p, markers)).alias("words")))
        found = F.array_distinct(F.filter(pieces, lambda p: p.words.isNotNull()))
        return F.transform(found, lambda p: F.struct(F.lit(column).alias("role"), p.organisation.alias("organisation"), p.words.alias("words")))

    every = F.flatten(F.array(*(F.coalesce(organisations(c), F.array()) for c in ORGANISATION_COLUMNS)))
    named = deduped.select("source_file", "record_number", F.inline(every)).select("*", F.explode(F.array_distinct("words")).alias("last_name"))
    pairs = surname_join(named, roster, **join_options)
    first, last = F.col("managerfirstname"), F.col("managerlastname")
    times = F.size(F.filter("words", lambda w: w == first))
    scoring = F.when(times > F.when(first == last, 1).otherwise(0), 2).otherwise(3).cast("int")
    return pairs.select("obs_manager", "source_file", "record_number", F.col("role").alias("name_column"), "organisation", scoring.alias("Scoring"))


def co_sellers(deduped: DataFrame) -> DataFrame:
    """Sellers besides the first, one row for each way to read their name.

    ``role`` is the column that names them and ``total_name`` their piece between '&' signs.  A
    name of several words is read surname first and surname last.  A single word after an
    '&' is a first name; the surname is then the first word of the column.
    """

    def named(column: str) -> Column:
        pieces = F.split(column, "&")
        shared = F.get(ws_words(pieces[0]), 0)

        def readings(piece: Column, at: Column) -> Column:
            words = ws_words(piece)
            alone = F.struct(shared.alias("last_name"), F.get(words, 0).alias("first_name"), F.lit("").alias("mid_name"))
            found = F.when(F.size(words) > 1, name_readings(words)).when((F.size(words) == 1) & (at > 0) & shared.isNotNull(), F.array(alone)).otherwise(F.array())
            return F.transform(found, lambda r: F.struct(F.lit(column).alias("role"), strip_ws(piece).alias("total_name"), r.last_name.alias("last_name"), r.first_name.alias("first_name"), r.mid_name.alias("mid_name")))

        read = F.transform(pieces, readings)
        return F.coalesce(F.flatten(F.slice(read, 2, F.greatest(F.size(read), F.lit(1))) if column == "sellername1" else read), F.array())

    both = F.concat(*(named(c) for c in ("sellername1", "sellername2")))
    return deduped.where(seller_passes_org_filters()).select("source_file", "record_number", F.inline(F.array_distinct(both)))


def co_seller_links(deduped: DataFrame, roster: DataFrame, **join_options) -> DataFrame:
    """Managers whose first and last name are those of a co-seller or second seller in either reading.

    ``Scoring`` is 1 if the middle name of such a reading agrees too, else 2.
    """
    managers = roster.where("managerfirstname != '' and managerlastname != ''")
    pairs = surname_join(co_sellers(deduped), managers, names=2, **join_options)
    scoring = F.when(F.col("mid_name") == F.col("managermiddlename"), 1).otherwise(2).cast("int")
    key = ["obs_manager", "source_file", "record_number", F.col("role").alias("seller_column"), "total_name"]
    return pairs.select(*key, scoring.alias("Scoring")).groupBy("obs_manager", "source_file", "record_number", "seller_column", "total_name").agg(F.min("Scoring").alias("Scoring"))
