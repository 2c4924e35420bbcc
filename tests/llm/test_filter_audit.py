"""The filter audit against a restatement that applies the filters one after another."""

import itertools
import re
from collections import Counter

import pytest

from namelink.llm import filter_audit

SCHEMA = "doc_id bigint, text string, lang string, part string, failed string, hash string"


def fails(texts):
    """The letters of the filters each document fails, by position."""
    out = []
    for i, (doc_id, text) in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t in texts)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), earlier)
        out.append({f for f, t in zip("ABCDE", tests) if t})
    return out


def audit(rows, labels):
    """Every figure, by running each order over the documents."""
    failed, out = fails([(r[0], r[1]) for r in rows]), Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for (doc_id, _, lang, *_), bad in zip(rows, failed):
            part, gone = lang or "", False
            good, toxic = labels.get(doc_id, (0, 0))
            for step, f in enumerate(order, 1):
                key = (part, order, step)
                out[key, "removed"] += not gone and f in bad
                out[key, "good_lost"] += not gone and f in bad and good == 1
                out[key, "toxic_lost"] += not gone and f in bad and toxic == 1
                out[key, "redundant"] += gone and f in bad
                out[key, "unique_fails"] += bad == {f}
                out[part, f] += not gone and f in bad
                gone = gone or f in bad
                out[key, "kept"] += not gone
    return out


@pytest.fixture(scope="module")
def rows():
    many = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", many, many, many + " #", "A B C", many.upper(), "same " * 300, "same " * 300, many, " \n", many + " ~", many]
    made = [(i, t, ("en", "de", None)[i % 3], "x", "x", "x") for i, t in enumerate(texts)]
    return [*made, made[3], (None, many, "en", None, None, None), (None, "", None, None, None, None)]


@pytest.mark.parametrize("slots", [None, 64])  # with 64 counters nearly every text may be a repeat
def test_figures_equal_a_run_of_every_order(spark, rows, slots):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    labels = {2: (1, 0), 3: (1, 1), 4: (None, 1), 9: (0, None), 7: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (7, 0, 0)], "doc_id bigint, quality int, toxic int")
    want = audit(rows, labels)
    got = filter_audit.audit_filters(docs, table, slots=slots).collect()
    assert len(got) == 3 * 120 * 5
    for r in got:
        key = (r.part, r.filter_order, r.step)
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == want[key, name], (key, name)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
