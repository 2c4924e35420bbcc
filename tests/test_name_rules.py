"""Hand-traced name-rule cases and a property check against a plain-Python statement of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namelink.functions.names import flagged_name_parts, owner_first, owner_middle, roster_name_parts, seller_middle
from namelink.functions.text import before_first, digit_tag, name_tokens, strip_ws
from namelink.operators import clean, link, parties

ROSTER_CASES = [
    ("SMITH", "", "", "SMITH"),
    ("JOHN SMITH", "JOHN", "", "SMITH"),
    ("J. SMITH", "", "J", "SMITH"),
    ("J.R. SMITH", "J.R.", "", "SMITH"),
    ("JOHN A. SMITH", "JOHN", "A", "SMITH"),
    ("J. ALAN SMITH", "ALAN", "J", "SMITH"),
    ("J. R. SMITH", "R.", "J", "SMITH"),
    ("JOHN A B SMITH", "JOHN", "", "SMITH"),
    ("J. ALAN B SMITH", "ALAN", "", "SMITH"),
    ("JOHN SMITH JR", "JOHN", "SMITH", "JR"),
    ("JOHN SMITH ", "JOHN", "SMITH", ""),
    ("JOHN SMITH", "", "", "JOHN SMITH"),
]


def test_roster_positional_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in ROSTER_CASES], "managername string")
    got = {r[0]: tuple(r[1:]) for r in df.select("managername", *roster_name_parts("managername").values()).collect()}
    assert got == {c[0]: c[1:] for c in ROSTER_CASES}


def _python_roster_parts(name):
    """The positional rule written out with Python strings, for comparison."""
    t = name.split(" ")
    n = len(t)
    initial = len(t[0].replace(".", "").strip()) == 1
    last = t[-1].strip()
    if n == 1:
        return "", "", last
    if n == 2:
        return ("", t[0].replace(".", "").strip(), last) if initial else (t[0].strip(), "", last)
    if n == 3:
        if initial:
            return t[1].strip(), t[0].replace(".", "").strip(), last
        return t[0].strip(), t[1].replace(".", "").strip(), last
    return (t[1].strip() if initial else t[0].strip()), "", last


NAME_ALPHABET = st.sampled_from(list("ABJ.") + [" ", " ", " ", "\t"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(NAME_ALPHABET, min_size=0, max_size=14), min_size=30, max_size=30))
def test_roster_rules_match_python_statement(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "managername string")
    got = [tuple(r) for r in df.select(*roster_name_parts("managername").values()).collect()]
    assert got == [_python_roster_parts(n) for n in names]


FLAGGED_CASES = [
    ("SMITH", 1, "", "", "SMITH"),
    ("VAN DYKE", 1, "", "VAN", "DYKE"),
    ("SMITH", 0, "SMITH", "", "SMITH"),
    ("JOHN A. SMITH", 0, "JOHN", "A.", "SMITH"),
    ("ANNA A SMITH", 0, "ANNA", "A", "SMITH"),
    ("JOHN SMITH", None, "", "", ""),
    ("JOHN SMITH", 2, "", "", ""),
]


def test_flagged_rules(spark):
    df = spark.createDataFrame([c[:2] for c in FLAGGED_CASES], "managername string, lastname_only int")
    got = [tuple(r) for r in df.select(*flagged_name_parts("managername", "lastname_only").values()).collect()]
    assert got == [c[2:] for c in FLAGGED_CASES]


def test_seller_primary_name_and_middle(spark):
    cases = [
        ("SMITH JOHN A.", "SMITH JOHN A.", "A."),
        ("SMITH JOHN & MARY", "SMITH JOHN ", ""),
        ("SMITH JOHN A & MARY B", "SMITH JOHN A ", "A"),
        ("VAN DYKE JOHN", "VAN DYKE JOHN", "JOHN"),
        (None, None, ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    total = before_first("s", "&")
    got = [tuple(r) for r in df.select(total, seller_middle(total)).collect()]
    assert got == [c[1:] for c in cases]


def test_owner_first_and_middle(spark):
    cases = [
        ("JOHN", "JOHN", ""),
        ("JOHN A", "JOHN", "A"),
        ("JOHN A B", "JOHN", "A B"),
        ("JOHN ALAN", "JOHN", "ALAN"),
        ("A ALAN", "ALAN", "ALAN"),
        ("A A", "A A", "A"),
        ("", "", ""),
        (None, None, ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "f string")
    mid = owner_middle("f")
    got = [tuple(r) for r in df.select(owner_first("f", mid), mid).collect()]
    assert got == [c[1:] for c in cases]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("deeds_03_012b.dta", "  Ab C ", "Doe  V. jane")], "f string, s string, n string"
    )
    r = df.select(digit_tag("f"), strip_ws("s"), name_tokens("n")).first()
    assert r[0] == "03_012"
    assert r[1] == "Ab C"
    assert r[2] == ["doe", "v.", "jane"]


def test_roster_cleaning_markers(spark):
    # Made-up roster names for the marker rules.
    names = ["ACME LLC II", "PAUL INCE", "ACME Llc", "", None, "1", "DOE TRUST", "JANE DOE", "X Team"]
    df = spark.createDataFrame([(i, n, 0, None) for i, n in enumerate(names)], "obs_manager bigint, managername string, lastname_only int, fund_state string")
    kept = sorted(r[0] for r in clean.clean_roster(df).select("managername").collect())
    assert kept == sorted(["ACME Llc", "", "JANE DOE"])


DEED_COLS = (
    "record_number bigint, sellerlastname string, sellerfirstname string, sellername1 string, sellername2 string, "
    "owner1lastname string, owner1firstnamemi string, owner2lastname string, owner2firstnamemi string, "
    "source_file string, source_row bigint, file_name string"
)


def _deed(i, s1, s2, o1=None, o2=None):
    return (i, "DOE", "JANE", s1, s2, o1, "JANE" if o1 else None, o2, "JOHN" if o2 else None, "f_1.dta", i, "1")


def test_party_filters(spark):
    rows = [
        _deed(1, "LAKE COUNTY", "DOE JANE"),
        _deed(2, "ACME LLC", None),
        _deed(3, "ACME LLC", ""),
        _deed(4, "DOE TRUST", None),
        _deed(5, "DOE TRUST ", None),
        _deed(6, None, "ACME LLC"),
        _deed(7, "", "DOE JANE"),
        _deed(8, None, None),
        _deed(9, "DOE JANE", None, "ACME LLC II", None),
        _deed(10, "DOE JANE", None, "ACME MTG", None),
        _deed(11, "DOE JANE", None, None, "ACME MTG"),
        _deed(12, "DOE JANE", None, "ACME LLC", "DOE"),
    ]
    df = spark.createDataFrame(rows, DEED_COLS)
    scored = {r[0] for r in parties.seller_parties(df).select("record_number").collect()}
    strict = {r[0] for r in parties.seller_parties(df, parties.STRICT_SELLERS).select("record_number").collect()}
    assert scored == {3, 4, 6, 9, 10, 11, 12}
    assert strict == scored - {6}
    owners = {(r[0], r[1]) for r in parties.owner_parties(df).select("record_number", "role").collect()}
    assert (9, "owner1") not in owners
    assert (10, "owner1") in owners
    assert not any(k == 11 for k, _ in owners)
    assert {(12, "owner1"), (12, "owner2")} <= owners


def test_scores(spark):
    cases = [
        ("JOHN", "A", "JOHN", "A", 1),
        ("JOHN", "", "JOHN", "", 1),
        ("", "", "", "", 1),
        ("JOHN", "ALAN", "JOHN", "A", 2),
        ("JOHN", "A", "MARY", "A", 3),
        ("John", "", "JOHN", "", 3),
        ("", "", None, "", 3),
    ]
    df = spark.createDataFrame(cases, "rf string, rm string, pf string, pm string, want int")
    got = df.select(link.score(F.col("pf") == F.col("rf"), F.col("pm") == F.col("rm")).alias("s"), "want").collect()
    assert [r[0] for r in got] == [r[1] for r in got]
