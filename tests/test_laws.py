"""Laws the jobs must obey, checked against brute force or each other."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import Window

from linkage_rows import rows_of
from namelink.operators import graph, link, parties, reports
from namelink.plans import linkage
from namelink.plans import reports as jobs
from namelink.plans import vectors
from namelink.sources import tables


def test_salted_shuffle_join_equals_broadcast_join(spark, odd):
    roster = tables.read_roster_table(spark, odd)
    deeds = tables.read_deeds(spark, odd)
    broadcast = linkage.link_scored_from(roster, deeds)
    salted = linkage.link_scored_from(roster, deeds, broadcast_limit=0, hot_threshold=50)
    assert rows_of(broadcast) == rows_of(salted)


def test_links_do_not_depend_on_input_partitioning(spark, odd):
    roster = tables.read_roster_table(spark, odd)
    deeds = tables.read_deeds(spark, odd)
    a = linkage.link_scored_from(roster, deeds)
    b = linkage.link_scored_from(roster.repartition(3), deeds.repartition(17, "record_number"))
    assert rows_of(a) == rows_of(b)


def test_links_are_unique_on_their_key(spark, odd):
    links = linkage.link_scored(spark, odd)
    key = ["obs_manager", "source_file", "record_number", "sellerORowner"]
    assert links.count() == links.select(*key).distinct().count()


def test_strict_rows_are_score_one_rows(spark, odd):
    strict = jobs.link_strict(spark, odd)
    scored = linkage.link_scored(spark, odd).filter("Scoring = 1").drop("Scoring")
    assert strict.subtract(scored).count() == 0


def test_funnel_never_grows(spark, odd):
    bad = jobs.match_funnel(spark, odd).filter(
        (F.col("managers_last") < F.col("managers_last_first")) | (F.col("managers_last_first") < F.col("managers_full"))
    )
    assert bad.count() == 0


def test_numbering_over_many_slices_matches_window(spark, odd):
    links = linkage.link_scored(spark, odd).select("obs_manager", "record_number", "sellerORowner", "source_file")
    order = ["obs_manager", "record_number", "sellerORowner"]
    sliced = reports.index_within_groups(links, "source_file", order, partitions=23)
    window = links.withColumn("row_index", F.row_number().over(Window.partitionBy("source_file").orderBy(*order)) - 1)
    assert rows_of(sliced) == rows_of(window)


def test_components_match_union_find(spark, odd):
    links = linkage.link_scored(spark, odd).filter("Scoring <= 2")
    got = {r[0]: (r[1], r[2]) for r in graph.manager_record_components(links).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_party = {}
    for r in links.select("obs_manager", "source_file", "record_number", "sellerORowner").collect():
        find(r[0])
        by_party.setdefault(tuple(r[1:]), []).append(r[0])
    for members in by_party.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), set()).add(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_lsh_pairs_are_true_pairs_with_high_recall(spark, odd):
    exact = {(r[0], r[1]): r[2] for r in vectors.cosine_pairs(spark, odd).collect()}
    approx = {(r[0], r[1]): r[2] for r in vectors.cosine_pairs_approx(spark, odd).collect()}
    assert all(k in exact and abs(exact[k] - d) < 1e-9 for k, d in approx.items())
    assert len(approx) >= 0.95 * len(exact)


def test_probe_distances_agree_with_pairs(spark, odd):
    probe = vectors.cosine_to_probe(spark, odd)
    manager = probe.select("probe_obs_manager").first()[0]
    near = {r[0] for r in probe.filter("distance < 0.2").select("record_number").collect()}
    pairs = {r[0] for r in vectors.cosine_pairs(spark, odd).filter(F.col("obs_manager") == manager).select("record_number").collect()}
    assert near == pairs


def _deliver(deeds, folder, delivery, shard, files=1):
    deeds.filter(F.col("source_file") == shard).repartition(files).write.parquet(os.path.join(folder, f"delivery_id={delivery}"))


def test_lateness_ignores_clock_changes(spark):
    from namelink.operators import shards

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, "a", datetime(2024, 3, 11, 12)), (2, "b", datetime(2024, 3, 9, 12))]
        manifest = spark.createDataFrame(rows, "delivery_id bigint, source_file string, arrived_at timestamp_ntz")
        behind = {r.delivery_id: r.days_behind for r in shards.shard_arrival_lateness(manifest).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert behind == {1: 2.0, 2: None}


def _deliveries(spark, files):
    """Deliveries of ``files`` in list order; equal arrival times are broken by delivery id."""
    rows = [(f, i // 2, i) for i, f in enumerate(files)]
    return spark.createDataFrame(rows, "source_file string, arrived_at bigint, delivery_id bigint")


def test_min_over_later_equals_brute_force(spark):
    from namelink.operators import shards

    # Made-up keys and values for the test, including null values and one-row partitions.
    rows = [("f%02d" % i, None if i % 7 == 3 else (i * 37) % 23) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, v int")
    want = {}
    for k, _ in rows:
        later = [v for k2, v in rows if k2 > k and v is not None]
        want[k] = min(later) if later else None
    for parts in (1, 3, 40):
        got = {r["k"]: r["m"] for r in shards.min_over_later(df, "k", "v", "m", partitions=parts).collect()}
        assert got == want


def test_numbered_rows_are_stored_once_as_a_table(spark):
    rows = spark.createDataFrame([("a" if i % 3 else None, i) for i in range(50)], "file string, id bigint")
    numbered = reports.index_within_groups(rows, "file", ["id"], partitions=7)
    assert numbered.inputFiles()
    for file in ("a", None):
        ids = [i for i in range(50) if ("a" if i % 3 else None) == file]
        assert sorted((r.row_index, r.id) for r in numbered.collect() if r.file == file) == list(enumerate(ids))


def test_links_are_made_in_order_without_moving_them(spark, odd):
    found = parties.extract_parties(linkage.dedup_deeds_per_shard(spark, odd))
    roster = linkage.parse_roster_names(spark, odd)
    want = rows_of(linkage.link_scored(spark, odd))
    for options in ({}, {"range_links": 50}, {"broadcast_limit": 0}):
        ordered = link.link_parties_in_order(found, roster, **options)
        got = [(r.source_file, r.obs_manager, r.record_number, r.sellerORowner) for r in ordered.collect()]
        assert got == sorted(got) and rows_of(ordered) == want
        if "broadcast_limit" not in options:
            moved = ordered._jdf.queryExecution().optimizedPlan().toString()
            assert moved.index("Join") < moved.index("RepartitionByExpression")


def test_shards_are_put_together_before_they_are_linked(spark, small):
    roster, deeds = tables.read_roster_table(spark, small), tables.read_deeds(spark, small)
    for limit in ({}, {"broadcast_limit": 0}):
        links = linkage.link_scored_from(roster, deeds, together="source_file", **limit)
        assert rows_of(links) == rows_of(linkage.link_scored_from(roster, deeds))
        plan = links._jdf.queryExecution().optimizedPlan().toString()
        assert (plan.index("Join") < plan.index("RebalancePartitions")) == (not limit)
