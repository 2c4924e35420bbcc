"""Column expressions for name text: white-space stripping, marker tests and tokens.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as understood by Python's ``str.isspace``: ASCII control
# white space, the file/group/record/unit separators, NEL, the no-break space and
# the Unicode space separators.  Written as a regex character class that both
# Java regex (Spark) and RE2 (DuckDB) accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_TOKEN_PATTERN = f"[^{WHITESPACE_CLASS[1:-1]}]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def has_edge_ws(c: str | Column) -> Column:
    """True when a non-empty value starts or ends with Unicode white space."""
    return F.coalesce(col_of(c).rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$"), F.lit(False))


def any_marker(c: str | Column, markers: Iterable[str], how: str) -> Column:
    """Two-valued marker test: ``how`` is 'contains' or 'endswith'; null never matches."""
    c = col_of(c)
    tests = [c.contains(m) if how == "contains" else c.endswith(m) for m in markers]
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    return F.coalesce(hit, F.lit(False))


def before_first(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep``, untrimmed; the whole value if there is none."""
    return F.substring_index(col_of(c), sep, 1)


def digit_tag(c: str | Column) -> Column:
    """Maximal runs of ASCII digits, in order, joined by '_' ('' when there are none)."""
    return F.array_join(F.regexp_extract_all(col_of(c), F.lit("[0-9]+"), 0), "_")


def name_tokens(c: str | Column) -> Column:
    """Lower-cased tokens split on runs of Unicode white space; empty tokens dropped."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(_TOKEN_PATTERN), 0)


def ws_words(c: str | Column) -> Column:
    """The words between runs of Unicode white space, case kept (null stays null)."""
    return F.regexp_extract_all(col_of(c), F.lit(_TOKEN_PATTERN), 0)
