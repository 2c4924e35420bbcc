"""Name-part rules as Column expressions.

Roster names are FIRST [MIDDLE] LAST, seller names LAST FIRST [MIDDLE], owner given
names FIRST [MIDDLE...].  Parts that cannot be found are the empty string, never
null, because matching compares them exactly and '' must equal ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namelink.functions.text import col_of, strip_ws


def _no_periods(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c, r"\.", ""))


def roster_name_parts(name: str | Column) -> dict[str, Column]:
    """Positional split of a roster name (FIRST [MIDDLE] LAST) on single spaces.

    ``t`` keeps empty tokens.  A leading initial is a first token that is one
    character once periods and surrounding white space are removed.  The last
    name is always the final token; the middle name is only read from two- and
    three-token names.
    """
    t = F.split(col_of(name), " ", -1)
    n = F.size(t)
    t0, t1 = F.get(t, 0), F.get(t, 1)
    initial = F.length(_no_periods(t0)) == 1
    first = (
        F.when(n == 1, F.lit(""))
        .when((n == 2) & initial, F.lit(""))
        .when(initial, strip_ws(t1))
        .otherwise(strip_ws(t0))
    )
    middle = (
        F.when((n == 2) & initial, _no_periods(t0))
        .when((n == 3) & initial, _no_periods(t0))
        .when(n == 3, _no_periods(t1))
        .otherwise(F.lit(""))
    )
    last = strip_ws(F.element_at(t, -1))
    return {
        "managerfirstname": F.coalesce(first, F.lit("")),
        "managermiddlename": F.coalesce(middle, F.lit("")),
        "managerlastname": F.coalesce(last, F.lit("")),
    }


def flagged_name_parts(name: str | Column, flag: str | Column) -> dict[str, Column]:
    """Split a roster name with the ``lastname_only`` flag (vector matcher's roster prep).

    ``head``/``tail`` are the text before/after the last space.  Flag 1: surname
    alone or with leading parts kept as the middle name.  Flag 0: the last token of
    ``head`` (when ``head`` has several) is the middle name and is cut, with its
    preceding space, from the end of the first name.  Any other flag gives ''.
    """
    name, flag = col_of(name), col_of(flag)
    has_space = F.instr(name, " ") > 0
    tail = F.substring_index(name, " ", -1)
    head = F.when(has_space, F.substring(name, F.lit(1), F.length(name) - F.length(tail) - 1))
    head_tokens = F.split(head, " ", -1)
    head_has_several = F.size(head_tokens) > 1
    head_last = F.element_at(head_tokens, -1)
    head_cut = F.substring(head, F.lit(1), F.length(head) - F.length(head_last) - 1)

    first = (
        F.when(flag == 1, F.lit(""))
        .when((flag == 0) & ~has_space, name)
        .when((flag == 0) & head_has_several, head_cut)
        .when(flag == 0, head)
        .otherwise(F.lit(""))
    )
    middle = (
        F.when((flag == 1) & has_space, head)
        .when((flag == 0) & has_space & head_has_several, head_last)
        .otherwise(F.lit(""))
    )
    last = (
        F.when(flag.isin(0, 1) & has_space, tail)
        .when(flag.isin(0, 1), name)
        .otherwise(F.lit(""))
    )
    return {
        "managerfirstname": F.coalesce(first, F.lit("")),
        "managermiddlename": F.coalesce(middle, F.lit("")),
        "managerlastname": F.coalesce(last, F.lit("")),
    }


def seller_middle(total_name: str | Column) -> Column:
    """Third single-space token of the primary seller name, stripped; '' otherwise."""
    t = F.split(col_of(total_name), " ", -1)
    return F.coalesce(F.when(F.size(t) > 2, strip_ws(F.get(t, 2))), F.lit(""))


def owner_middle(given: str | Column) -> Column:
    """Everything after the first space of an owner's given names; '' if none or null."""
    return F.coalesce(F.get(F.split(col_of(given), " ", 2), 1), F.lit(""))


def owner_first(given: str | Column, middle: str | Column) -> Column:
    """First given-name token that is not a single character found in the middle name.

    Falls back to the whole given-name text when every token is such an initial;
    null stays null.
    """
    given, middle = col_of(given), col_of(middle)
    survivors = F.filter(
        F.split(given, " ", -1),
        lambda x: ~((F.length(x) == 1) & (F.instr(middle, x) > 0)),
    )
    return F.coalesce(F.get(survivors, 0), given)


def name_readings(words: Column) -> Column:
    """Both ways to read a name of two or more words, as ``last_name, first_name, mid_name``.

    The first is LAST FIRST [MIDDLE], ignoring further words; the second FIRST [MIDDLE] LAST,
    with the final word as the surname.  A missing middle name is ''.
    """

    def reading(last: Column, first: Column, middle: Column) -> Column:
        return F.struct(last.alias("last_name"), first.alias("first_name"), F.coalesce(middle, F.lit("")).alias("mid_name"))

    long = F.size(words) > 2
    surname_first = reading(F.get(words, 0), F.get(words, 1), F.get(words, 2))
    return F.array(surname_first, reading(F.element_at(words, -1), F.get(words, 0), F.when(long, F.get(words, 1))))
