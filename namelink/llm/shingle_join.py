"""Documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

Each set of shingles becomes a parity sketch: hashes deal the shingles into parts, and
the hashes in a part are XORed into one word.  Every shingle that only one of two sets
has changes one part at most, so the number of unequal parts is a lower bound of the
symmetric difference.  Similar sets differ in few shingles; with more parts than that,
some part must be equal (pigeonhole), and equal parts are found by a join.

Sketches are made per band of set sizes, as the number of parts follows the size.  Sets
that would need more than ``PARTS`` parts use the first ``PARTS`` of a sketch with about
four shingles a part; a linked pair then agrees in none with a chance under one in 100,000.

Candidates are verified on the whole sets.  A set is first compared with the smallest of
its partners; pairs that the links found so far already join need no comparison.  Sets
that are still apart from others in their buckets then meet by their rarest shingles, of
which similar sets must share one, and every such pair is verified.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.llm.class_ngrams import lower_words
from namelink.llm.components import broadcast_if_small, connected_components
from namelink.llm.storage import stored
from namelink.llm.word_blocks import cut, index_words

WORDS = 5
PERCENT = 80
PARTS = 32
BAND = 1.25
SMALL = 10
SPARE = 4  # parts beyond the pigeonhole bound, as empty parts find nothing


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct 64-bit shingle hashes; a text of one to four words is one shingle."""
    words, _, found, at = index_words(texts, lower_words, 1)
    digests = np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in words), np.uint64)
    each = digests[found] if len(words) else np.zeros(0, np.uint64)
    sets = []
    for a, b in zip(at, at[1:]):
        k = min(int(b - a), WORDS)
        mixed = np.full(max(b - a - k + 1, 0) if k else 0, k, np.uint64)
        for i in range(k):
            mixed = (mixed ^ each[a + i : b - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def set_name(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of the non-empty parts, in the band of the set's size and the one below.

    In small sets, parts that are empty or cancel out could leave a similar pair without a
    common key, so the shingles of a set of up to ``SMALL`` are keys as well.
    """
    size, keys = len(shingles), [shingles.view(np.int64)] if len(shingles) <= SMALL else []
    if not size:
        return np.zeros(0, np.int64)
    own = int(np.log(size) / np.log(BAND) + 1e-9)
    for band in (own, own - 1):
        if band < 0:
            continue
        low, high = BAND**band, BAND ** (band + 2)
        needed = int(2 * high * (100 - PERCENT) / (100 + PERCENT)) + 1 + SPARE
        parts = needed if needed <= PARTS else max(int(low / 4), PARTS)
        bounds = (np.arange(min(parts, PARTS) + 1, dtype=np.float64) * (2.0**64 / parts)).clip(0, 2.0**64 - 2048).astype(np.uint64)
        if parts <= PARTS:
            bounds[-1] = np.uint64(2**64 - 1)
        cuts = np.searchsorted(shingles, bounds)
        full = np.flatnonzero(np.diff(cuts))
        if len(full):
            xored = np.bitwise_xor.reduceat(shingles[: cuts[-1]], cuts[full])
            place = (np.uint64(band) * np.uint64(PARTS + 1) + full.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            keys.append((xored ^ place).view(np.int64))
    return np.unique(np.concatenate(keys))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _per_set(docs: DataFrame, columns: str, rows_of) -> DataFrame:
    def run(batches):
        for batch in cut(batches):
            yield rows_of(batch.column("doc_id"), shingle_sets(batch.column("text")))

    return _texts(docs).mapInArrow(run, columns)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are lower-cased (A-Z) stretches without ASCII white space.  ``component_id`` is
    the smallest ``doc_id`` reachable by links, the document's own included.  Null and
    empty texts link with nothing.  Rows repeated with the same id get the same answer.
    """
    def sketches(ids, sets):
        names, keys = [set_name(s) if len(s) else None for s in sets], [sketch_keys(s) for s in sets]
        return pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "name", "keys"])

    every = stored(_per_set(docs, "doc_id bigint, n_shingles bigint, name bigint, keys array<bigint>", sketches))
    parts = stored(every.where("name is not null").select("name", "keys").dropDuplicates(["name"])).select(F.explode("keys").alias("key"), "name")
    shared = parts.groupBy("key").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first != last").select("key", "first")
    members = stored(parts.join(shared, "key").distinct())
    links = _verified_links(docs, members)
    smallest = every.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("own"))
    roots = connected_components(links).withColumnRenamed("node", "name")
    joined = smallest.join(roots, "name")
    component = joined.groupBy("root").agg(F.min("own").alias("least")).join(joined, "root").select("name", "least")
    answer = smallest.join(component, "name", "left").select("name", F.coalesce("least", "own").alias("component_id"))
    return every.join(answer, "name", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _verified_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links that join all similar sets, from the buckets (``key``) and the first name in each."""

    def arrays(ids, sets):
        kept = [(set_name(s), s.view(np.int64)) for s in sets if len(s)]
        return pa.record_batch([pa.array([n for n, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.list_(pa.int64()))], ["name", "shingles"])

    wanted = stored(members.select("name").distinct())
    sets = _per_set(docs, "name bigint, shingles array<bigint>", arrays).join(broadcast_if_small(wanted), "name")
    sets = stored(sets.dropDuplicates(["name"]))
    left = sets.select(F.col("name").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("name").alias("b"), F.col("shingles").alias("right"))

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(left, "a").join(right, "b")
        both = both.where(100 * F.least(F.size("left"), F.size("right")) >= PERCENT * F.greatest(F.size("left"), F.size("right")))
        both = both.select("a", "b", (F.size("left") + F.size("right")).alias("sizes"), F.size(F.array_intersect("left", "right")).alias("same"))
        return stored(both.where(100 * F.col("same") >= PERCENT * (F.col("sizes") - F.col("same"))).select("a", "b"))

    def apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
        """The pairs that the links do not join yet."""
        roots = connected_components(links)
        for side in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
        return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")

    tried = stored(members.where("name != first").groupBy("name").agg(F.min("first").alias("first")).select(F.col("name").alias("a"), F.col("first").alias("b")))
    links = verify(tried)
    firsts = members.where("name != first").select(F.col("name").alias("a"), F.col("first").alias("b")).distinct()
    more = stored(apart(firsts, links).join(tried, ["a", "b"], "left_anti"))
    links = links.unionByName(verify(more))
    tried = tried.unionByName(more)
    roots = connected_components(links).withColumnRenamed("node", "name")
    placed = members.join(roots, "name", "left").select("key", "name", F.coalesce("root", "name").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    still = placed.join(split, "key").select("name", "root").distinct()
    rest = stored(_sharing_rare(still.join(sets, "name")).join(tried, ["a", "b"], "left_anti").join(tried.toDF("b", "a"), ["a", "b"], "left_anti"))
    return links.unionByName(verify(rest))


def _sharing_rare(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets with different ``root`` that can be similar, judged by the rarest shingle they share.

    With each set's shingles in order of rarity, two sets share no more than what either
    has left from the first common one on.  No similar pair is missing.
    """
    each = sets.select("name", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    from_here = Window.partitionBy("name").orderBy(F.desc("n"), F.desc("shingle"))
    ranked = each.join(common, "shingle").withColumn("left", F.row_number().over(from_here))
    rare = stored(ranked.where(100 * F.col("left") >= PERCENT * F.col("size")).select("shingle", "name", "root", "size", "left"))
    a, b = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "root", "size", "left"))) for side in "ab")
    enough = (100 + PERCENT) * F.least("left_a", "left_b") >= PERCENT * (F.col("size_a") + F.col("size_b"))
    pairs = a.join(b, "shingle").where((F.col("name_a") < F.col("name_b")) & (F.col("root_a") != F.col("root_b")) & enough)
    return pairs.select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct()


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
