"""The training-text jobs on small made-up rows, against plain restatements of what they compute."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namelink.llm import (
    byte_bpe,
    class_ngrams,
    components,
    exact_dedup,
    language_id,
    line_crf,
    personal_data,
    shingle_join,
    site_quality,
    source_mix,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _host string, line string"
WORDS = "the river runs past old stone houses where people sold bread and fish every single morning before work began".split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, repeated and long texts; null ids' neighbours; extra columns with names the jobs use inside."""
    texts = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), prose(1, 59) + " changed", prose(2, 80), "a  b\r\n c 's \x1a ", prose(3, 30000)]
    texts += [f"shared line number one of all\n{prose(i, 70)}" for i in range(20, 30)]
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (7, 1), (9, 0), (None, 0)], "doc_id bigint, quality int")


def test_exact_copies(docs, empty):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sizes = Counter(r.text or "" for r in docs.collect())
    for r in exact_dedup.mark_copies(docs, run_rows=1).collect():
        keep = max(i for i, t in texts.items() if t == texts[r.doc_id])
        digest = hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, sizes[texts[r.doc_id]], keep == r.doc_id, digest)
    assert exact_dedup.mark_copies(empty).count() == 0


def test_bpe_encodes_as_the_library_and_round_trips(docs, empty, spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = byte_bpe.encode_corpus(docs, ranks)
    rows = encoded.collect()
    assert len(rows) == docs.count() and all(r.ids == own.encode_ordinary(texts[r.doc_id]) for r in rows)
    few = spark.createDataFrame([r for r in rows if r.doc_id < 9], encoded.schema)
    assert all(bytes(r.text or b"").decode() == texts[r.doc_id] for r in byte_bpe.decode_ids(few, ranks).collect())
    assert byte_bpe.encode_digests(empty, ranks).count() == 0


def brute_force(sets):
    """The first member of each one's group, comparing all pairs of sets."""
    first = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if first[i] != first[j] and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def on_one_template(n, words, changed):
    """Made-up texts that differ from one template in a few words each."""
    pick = random.Random(7)
    base = [f"{WORDS[i % len(WORDS)]}{i}" for i in range(words)]
    texts = []
    for _ in range(n):
        text = list(base)
        for at in pick.sample(range(words), changed):
            text[at] = f"{pick.choice(WORDS)}{pick.randrange(4)}"
        texts.append(" ".join(text))
    return texts


def test_texts_on_one_template_link_as_by_brute_force(spark):
    texts = on_one_template(150, 100, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = [t.split() for t in texts]
    want = brute_force([{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words])
    assert len(set(want)) > 1
    assert {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()} == dict(enumerate(want))


def test_small_similar_sets_always_share_a_key():
    pick = np.random.default_rng(1)
    for size in range(1, 13):
        for _ in range(2000):
            larger = np.unique(pick.integers(0, 2**64, size + size // 4, np.uint64))
            smaller = np.sort(pick.choice(larger, size, replace=False))
            assert np.intersect1d(shingle_join.sketch_keys(smaller), shingle_join.sketch_keys(larger)).size


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7)], "a long, b long")
    assert sorted(Counter(r.root for r in components.connected_components(edges).collect()).values()) == [31, 41]


def test_scores_use_counts_of_all_training_texts(docs, empty):
    rows = class_ngrams.score(docs.withColumn("held_out", F.col("doc_id") == 7)).collect()
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + [None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r.doc_id != 7 for w in tokens[r.doc_id])
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), sum(counts.values()))
        assert r.score < 0 and r.perplexity > 1
    assert class_ngrams.score(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_mix_holds_every_document_and_the_limit(docs, empty):
    light = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("n"))
    mixed = source_mix.mix(light, F.col("n"), max_repeats=1.5)
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}
    assert max(r.mix_epoch for r in mixed.collect()) <= 1
    assert source_mix.mix(empty.select("doc_id", "source"), F.lit(0)).count() == 0


def test_mix_keeps_texts_without_words_in_the_largest_source(spark):
    rows = spark.createDataFrame([(i, "s", 0 if i else 5) for i in range(20)], "doc_id bigint, source string, n bigint")
    assert source_mix.mix(rows, F.col("n")).where("mix_epoch = 0").count() == 20


# Made-up addresses and numbers, plain and disguised.
@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("write a.b@c.de now", "email:6:14"),
        ("ann (at) mail [dot] example [dot] org", "email:0:37"),
        ("10.0.0.256 and 10.0.0.25", "ip:15:24"),
        ("4111 1111 1111 1111", "card:0:19"),
        ("call +44 20 7946 0958.", "phone:5:21"),
        ("look at the dot on it", ""),
        ("jan at poczta dot pl", "email:0:20"),
        ("one nine two dot one six eight dot zero dot one", "ip:0:47"),
        ("+44 20 seven nine four six 0958", "phone:0:31"),
        ("Look at the dot in the middle", ""),
        ("\u0430lice@mail.org", "email:0:14,email:1:14"),
        ("call +44 20 7946 0958 one day", "phone:5:21"),
        ("one of two people had three or four", ""),
    ],
)
def test_personal_data(text, spans):
    plain = personal_data.plain_spans(text)
    assert personal_data.written(sorted(plain + personal_data.hidden_spans(text, plain))) == spans


def test_addresses_between_spaces_of_any_kind(spark):
    made_up = "ann\u00a0at\u00a0mail\u00a0dot\u00a0org"
    assert personal_data.find_personal_data(spark.createDataFrame([(1, made_up)], "doc_id bigint, text string")).first().spans == "email:0:19"


def test_mix_and_quality_take_tables_with_columns_named_like_their_own(spark, labels):
    columns = ("tokens", "rows", "quality", "mix_order", "_tokens", "_source")
    rows = [(i, "some words here", "s", "en", *columns) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, " + ", ".join(f"{c} string" for c in columns))
    mixed = source_mix.mix(docs, F.lit(3))
    assert mixed.columns == [c for c in docs.columns if c != "mix_order"] + list(source_mix.ADDED)
    assert {(r.tokens, r.rows) for r in mixed.collect()} == {("tokens", "rows")}
    rated = site_quality.with_site_quality(docs, site_quality.fit(docs, labels))
    assert rated.columns.count("quality") == 1 and rated.where("quality between 0 and 1").count() == 5


def test_mix_says_when_a_limit_cannot_be_kept(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 20)], "source string, tokens bigint")
    with pytest.raises(ValueError, match="max_repeats"):
        source_mix.choose(sources, budget=90.0, max_repeats=1.5)


def test_verdicts_and_quality_cover_all_rows(docs, empty, labels):
    crf, weights = line_crf.fit(docs, labels), site_quality.fit(docs, labels)
    verdicts = {r.doc_id: r for r in line_crf.judge_lines(docs, crf).collect()}
    assert not verdicts[0].kept and verdicts[0].n_words == 0 and verdicts[4].n_words == 60
    rated = site_quality.with_site_quality(docs, weights)
    assert rated.count() == docs.count() and rated.where("quality is null").count() == 0
    assert rated.columns == [*docs.columns, "quality"]
    assert line_crf.judge_lines(empty, crf).count() == site_quality.with_site_quality(empty, weights).count() == 0
    assert personal_data.find_personal_data(docs).count() == docs.count()


def test_languages_on_held_out_texts(spark, small, docs, empty):
    rows = language_id.document_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.85 * len(held)
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert got[0] == got[1] == "und" and got[4] == "en"
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0


def test_texts_are_rated_a_few_at_a_time(monkeypatch):
    texts = pa.array([None if i % 7 == 0 else f"Made-up text {i}! " * (i % 5) for i in range(1203)])
    weights, sizes = np.arange(8.0), []
    want = site_quality.style(texts) @ weights
    monkeypatch.setattr(site_quality, "style", lambda some, whole=site_quality.style: sizes.append(len(some)) or whole(some))
    assert np.allclose(site_quality.text_evidence(texts, weights), want)
    assert sum(sizes) == len(texts) and max(sizes) <= site_quality.TEXTS_AT_ONCE
