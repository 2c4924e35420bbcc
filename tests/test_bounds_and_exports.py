"""Jobs without an exact SQL statement: checked against brute force over the same rows."""

import glob
import inspect
import math
import os
import tempfile
from collections import Counter
from namelink.plans import linkage
from namelink.plans import reports as jobs


def test_approx_coverage_stays_within_its_error_bound(spark, odd):
    exact = {r["source_file"]: (r["managers"], r["records"]) for r in jobs.link_coverage(spark, odd).collect()}
    approx = {
        r["source_file"]: (r["managers_approx"], r["records_approx"]) for r in jobs.approx_link_coverage(spark, odd).collect()
    }
    assert set(approx) == set(exact) and None in exact
    for key, pair in exact.items():
        for want, got in zip(pair, approx[key]):
            assert got >= 0
            assert abs(got - want) <= (1 if want < 20 else 0.05 * want)


def test_quantile_ranks_stay_within_one_percent(spark, odd):
    per_manager = Counter(r["obs_manager"] for r in linkage.link_scored(spark, odd).select("obs_manager").collect())
    values = sorted(per_manager.values())
    n = len(values)
    got = {r["level"]: r["links"] for r in jobs.approx_links_per_manager_quantiles(spark, odd).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == values[-1]
    for level in (0.5, 0.9, 0.99):
        target = math.ceil(level * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[level]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_strict_and_scored_gap_lists_every_difference_with_its_cause(spark, odd):
    key = ["obs_manager", "source_file", "record_number", "sellerORowner"]
    scored = {tuple(r) for r in linkage.link_scored(spark, odd).filter("Scoring = 1").select(*key).collect()}
    strict = {tuple(r) for r in jobs.link_strict(spark, odd).select(*key).collect()}
    skipped = {r[0] for r in jobs.quarantine_bad_shards(spark, odd).select("source_file").collect()}
    want = {k: ("scored_only", "skipped_shard" if k[1] in skipped else "seller_filter") for k in scored - strict}
    want.update({k: ("strict_only", "unexplained") for k in strict - scored})
    got = {tuple(r[:4]): (r["side"], r["cause"]) for r in jobs.strict_vs_scored_gap(spark, odd).collect()}
    assert got == want
    assert not any(side == "strict_only" for side, _ in got.values())
