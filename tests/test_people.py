"""Jobs on people behind the names, against plain restatements over the same rows."""

import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from linkage_rows import rows_of
from namelink.operators import graph, misspelt
from namelink.plans import linkage, people

KEY = ("source_file", "record_number")


@pytest.fixture(scope="module")
def roster(spark, odd):
    return linkage.parse_roster_names(spark, odd).collect()


@pytest.fixture(scope="module")
def parties(spark, odd):
    sellers = [(*r[:2], "seller", r.last_name, r.first_name, r.mid_name) for r in linkage.seller_parties(spark, odd).collect()]
    return sellers + [(*r[:3], r.last_name, r.first_name, r.mid_name) for r in linkage.owner_parties(spark, odd).collect()]


def edits(a, b):
    """The edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near_surnames(roster, parties):
    out = []
    for m in roster:
        last, first = (m[c].upper().strip() for c in ("managerlastname", "managerfirstname"))
        for file, record, role, p_last, p_first, _ in parties:
            if not (last and first and (p_last or "").strip() and p_last != m.managerlastname and (p_first or "").upper().strip() == first):
                continue
            if abs(len(p_last.strip()) - len(last)) < 2 and edits(last, p_last.upper().strip()) < 2:
                out.append((m.obs_manager, file, record, role, m.managerlastname, p_last, p_first, edits(last, p_last.upper().strip())))
    return sorted(out, key=repr)


def test_misspelt_surnames_on_odd_rows(spark, odd, roster, parties):
    assert rows_of(people.link_misspelt_surnames(spark, odd)) == near_surnames(roster, parties)


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_misspelt_surnames_of_every_kind(spark, limit):
    surnames = ["SMITH", "MITH", "XSMITH", "SMITHE", "SMYTH", "ZMITH", "smith ", "SMTIH", "SSMITH", "SMIH", "ÖSMITH", "ÉMITH", "S", "", None, "AAB", "ABB", "AB", "BAB", "AAAB", "  "]
    roster = spark.createDataFrame([(i, n or "", f) for i, n in enumerate(surnames) for f in ("ANN",)] + [(99, "SMITH", ""), (98, "SMITH", "BOB")], "obs_manager bigint, managerlastname string, managerfirstname string")
    made = [("f", i, "seller", n, f, "") for i, n in enumerate(surnames) for f in ("ann", " BOB", "", None)]
    parties = spark.createDataFrame(made, "source_file string, record_number bigint, role string, last_name string, first_name string, mid_name string")
    want = near_surnames(roster.collect(), made)
    assert len(want) > 50 and rows_of(misspelt.misspelt_links(parties, roster, broadcast_limit=limit)) == want


def test_organisations_that_carry_a_name(spark, odd, roster):
    want = set()
    for d in linkage.dedup_deeds_per_shard(spark, odd).collect():
        for column in ("sellername1", "sellername2", "owner1lastname", "owner2lastname"):
            for piece in (d[column] or "").split("&"):
                at = [piece.index(m) for m in (" LLC", " TRUST", " MGMT", " Team", " INC") if m in piece]
                words = Counter(piece[: min(at)].split()) if at else {}
                for m in roster:
                    first, last = m.managerfirstname, m.managerlastname
                    if last and last in words:
                        both = words.get(first, 0) > (first == last)
                        want.add((m.obs_manager, d.source_file, d.record_number, column, piece.strip(), 2 if both else 3))
    assert want and rows_of(people.link_named_organisations(spark, odd)) == sorted(want, key=repr)


def readings(words):
    return [(words[0], words[1], words[2] if len(words) > 2 else ""), (words[-1], words[0], words[1] if len(words) > 2 else "")]


def test_co_sellers_in_both_readings(spark, odd, roster):
    kept = {(r.source_file, r.record_number) for r in linkage.dedup_deeds_per_shard(spark, odd).where(people.parties.seller_passes_org_filters()).select(*KEY).collect()}
    want = {}
    for d in linkage.dedup_deeds_per_shard(spark, odd).collect():
        if (d.source_file, d.record_number) not in kept:
            continue
        for column in ("sellername1", "sellername2"):
            pieces = (d[column] or "").split("&")
            for at, piece in enumerate(pieces):
                words, shared = piece.split(), pieces[0].split()
                if at == 0 and column == "sellername1":
                    continue
                named = readings(words) if len(words) > 1 else [(shared[0], words[0], "")] if words and at and shared else []
                for m in roster:
                    for last, first, middle in named:
                        if first and last and (last, first) == (m.managerlastname, m.managerfirstname):
                            key = (m.obs_manager, d.source_file, d.record_number, column, piece.strip())
                            want[key] = min(want.get(key, 2), 1 if middle == m.managermiddlename else 2)
    assert want and rows_of(people.link_co_sellers(spark, odd)) == sorted(((*k, v) for k, v in want.items()), key=repr)


def test_co_sellers_share_a_surname_and_keep_the_best_reading(spark):
    # Made-up names.
    fields = "sellername1 string, sellername2 string, source_file string, record_number bigint, sellerlastname string, sellerfirstname string"
    rows = [("DOE JOHN & JANE", None), ("DOE JOHN & JANE A DOE", "ROE ANN"), (None, "JANE & JANE DOE"), ("DOE JOHN & DOE JANE B X", "DOE & JANE"), ("& JANE", None), ("X LLC", None)]
    deeds = spark.createDataFrame([(a, b, "f", i, "DOE", "JOHN") for i, (a, b) in enumerate(rows)], fields)
    roster = spark.createDataFrame([(1, "DOE", "JANE", ""), (2, "DOE", "JANE", "A")], "obs_manager bigint, managerlastname string, managerfirstname string, managermiddlename string")
    got = {(r.obs_manager, r.record_number, r.seller_column, r.total_name): r.Scoring for r in people.hidden_names.co_seller_links(deeds, roster).collect()}
    want = {(0, "sellername1", "JANE"): (1, 2), (1, "sellername1", "JANE A DOE"): (2, 1), (2, "sellername2", "JANE DOE"): (1, 2), (3, "sellername1", "DOE JANE B X"): (2, 2), (3, "sellername2", "JANE"): (1, 2)}
    assert got == {(m, *k): v[m - 1] for k, v in want.items() for m in (1, 2)}


def people_of(links, parties):
    """Deeds of each manager grouped by shared companions, by joining groups until nothing changes."""
    names = defaultdict(set)
    for file, record, _, last, first, _ in parties:
        if last and first:
            names[file, record].add((last, first))
    deeds = defaultdict(set)
    for r in links:
        deeds[r.obs_manager, r.managerlastname, r.managerfirstname].add((r.source_file, r.record_number))
    out = []
    for (manager, *own), mine in deeds.items():
        groups = []
        for deed in mine:
            shared = names[deed] - {tuple(own)}
            touching = [g for g in groups if g[1] & shared]
            groups = [g for g in groups if g not in touching] + [({deed}.union(*(g[0] for g in touching)), shared.union(*(g[1] for g in touching)))]
        out += [(manager, *deed, min(r for _, r in group), len(group)) for group, _ in groups for deed in group]
    return sorted(out, key=repr)


def test_namesakes_on_odd_rows(spark, odd, parties):
    links = linkage.first_last_matches(spark, odd).collect()
    assert rows_of(people.split_namesakes(spark, odd)) == people_of(links, parties)


def test_a_long_chain_and_a_common_companion_are_one_person_each(spark):
    fields = "source_file string, record_number bigint, role string, last_name string, first_name string, mid_name string"
    made = []
    for i in range(60):  # deed i shares a companion with deed i + 1; deeds 100 to 159 all share one
        made += [("f", i, "owner1", "LINK", f"P{i}", ""), ("g", i, "owner2", "LINK", f"P{i}", ""), ("g", i, "seller", "LINK", f"P{i + 1}", "")]
        made += [("f", 100 + i, "seller", "COMMON", "ANN", ""), ("f", 200 + i, "seller", None, "X", ""), ("f", 200 + i, "owner1", "DOE", "JOHN", "")]
    links = [(m, last, "JOHN", f, r) for m, last in ((1, "DOE"), (2, "ROE")) for f, r in {p[:2] for p in made}]
    table = spark.createDataFrame(links, "obs_manager bigint, managerlastname string, managerfirstname string, source_file string, record_number bigint")
    got = rows_of(graph.split_namesakes(table, spark.createDataFrame(made, fields)))
    assert got == people_of(table.collect(), made) and Counter(r[4] for r in got)[120] == 240


def test_components_need_few_rounds(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(1000 + i, 999) for i in range(50)], "high bigint, low bigint")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(999, 1050), 999)}


def test_chance_matches(spark, odd, roster, parties):
    named = [(last, first) for _, _, _, last, first, _ in parties if last]
    both, lasts, firsts = Counter(named), Counter(n[0] for n in named), Counter(n[1] for n in named if n[1] is not None)
    want = []
    for m in roster:
        a, b = lasts[m.managerlastname], firsts[m.managerfirstname]
        want.append((m.obs_manager, m.managername, both[m.managerlastname, m.managerfirstname], a, b, round(a * b / len(named), 6)))
    assert rows_of(people.expected_chance_matches(spark, odd)) == sorted(want, key=repr)


def test_possible_deeds_of_every_manager(spark, odd, roster):
    found = defaultdict(lambda: (set(), set(), set()))
    for r in linkage.first_last_matches(spark, odd).collect():
        a, b = (re.sub(r"\.", "", r[c] or "").strip() for c in ("managermiddlename", "mid_name"))
        kind = 2 if not (a and b) else 0 if a == b else 1 if a[0] == b[0] else None
        if r.managerfirstname and kind is not None:
            for group, value in zip(found[r.obs_manager, r.managername, r.source_file, r.record_number], (kind, r.sellerORowner, " ".join(n for n in (r.first_name, r.mid_name, r.last_name) if n))):
                group.add(value)
    want = [(*k, people.MATCH_TYPES[min(kinds)], tuple(sorted(roles)), tuple(sorted(names))) for k, (kinds, roles, names) in found.items()]
    linked = {k[0] for k in found}
    want += [(m.obs_manager, m.managername, None, None, "none", (), ()) for m in roster if m.obs_manager not in linked]
    assert rows_of(people.potential_manager_deeds(spark, odd)) == sorted(want, key=repr)
