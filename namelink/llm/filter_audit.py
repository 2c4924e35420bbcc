"""What each filter of a cleaning chain takes out, in every order of the filters.

Five filters are applied to each document once and give a mask of those it fails.  Every
figure for every order then follows from how many documents have which mask, so the texts
are read no more often for 120 orders than for one.

Four filters look at a document alone.  The fifth fails texts that an earlier document
already holds, and would have to shuffle all texts.  A counting Bloom filter spares most of
that: every text adds one to a few counters, the tasks' counters are merged, and a text
with a counter that only it has touched is unique for certain.  Only the rest is grouped by
the whole text, for the smallest id of each.

The merged filter keeps one bit for each counter, ``SLOTS`` for each document but no more
than ``MOST_SLOTS`` in all, as every task gets a copy.  Beyond that size more unique texts
take part in the exact grouping; the results stay the same.
"""

from __future__ import annotations

import itertools
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.storage import stored
from namelink.llm.text_features import ascii_words, count
from namelink.llm.word_blocks import cut

FILTERS = "ABCDE"
LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
SLOTS = 12
MOST_SLOTS = 1 << 31
LEAST_SLOTS = 1 << 18
SLICES = 256
PROBES = 3


def failed_alone(texts: pa.Array) -> np.ndarray:
    """For each text the bits of the first four filters it fails.

    A: under ``LEAST_WORDS`` words.  B: under ``DISTINCT_PERCENT`` of the words are distinct.
    C: over ``CAPITALS_PERCENT`` of the characters are A-Z.  D: holds one of ``SYMBOLS``.
    """
    words = ascii_words(texts)
    n = np.diff(words.offsets.to_numpy()).astype(np.int64)
    ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    each = np.unique((np.repeat(np.arange(len(n)), n) << 32) | ids)
    distinct = np.bincount(each >> 32, minlength=len(n))
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    tests = (n < LEAST_WORDS, 100 * distinct < DISTINCT_PERCENT * n, 100 * count(texts, "[A-Z]") > CAPITALS_PERCENT * size, count(texts, SYMBOLS) > 0)
    return sum(test.astype(np.int64) << k for k, test in enumerate(tests))


def text_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(np.fromiter((xxhash.xxh3_64_intdigest(t) for t in texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts)).view(np.int64))


def probes(hashes: pa.Array, slots: int) -> np.ndarray:
    """The counters of each text, one row a text."""
    h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    step = (h >> np.uint64(17)) | np.uint64(1)
    return np.column_stack([(h + np.uint64(k) * step) % np.uint64(slots) for k in range(PROBES)]).astype(np.int64)


def crowded_counters(hashes: DataFrame, slots: int) -> np.ndarray:
    """One bit for each counter: whether the texts' ``hash`` values have touched it more than once.

    Each batch sends its counters in slices, as numbers with one bit for "twice or more".
    A slice of the filter is merged in one task, which gets a hot text once from each batch.
    """
    width = 8 * -(-slots // (8 * min(SLICES, -(-slots // LEAST_SLOTS))))

    def tally(batches):
        for batch in batches:
            at, n = np.unique(probes(batch.column("hash"), slots).ravel(), return_counts=True)
            edges = np.searchsorted(at, np.arange(0, slots + width, width))
            touched = ((at % width) << 1 | (n > 1)).astype("<u4")
            rows = [(s, touched[a:b].tobytes()) for s, (a, b) in enumerate(itertools.pairwise(edges)) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["slice", "touched"])

    def merge(batches):
        current, counters = None, None

        def merged():
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(counters > 1).tobytes()])], ["slice", "bits"])

        for batch in batches:
            for number, touched in zip(batch.column("slice").to_pylist(), batch.column("touched").to_pylist()):
                if number != current:
                    if current is not None:
                        yield merged()
                    current, counters = number, np.zeros(width, np.uint8)
                found = np.frombuffer(touched, "<u4")
                counters[found >> 1] = np.minimum(counters[found >> 1] + 1 + (found & 1), 2)
        if current is not None:
            yield merged()

    slices = hashes.mapInArrow(tally, "slice int, touched binary").repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, bits binary")
    bits = np.zeros(-(-slots // width) * width // 8, np.uint8)
    for row in slices.toLocalIterator():
        bits[row.slice * width // 8 :][: width // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def failed_filters(docs: DataFrame, slots: int | None = None) -> DataFrame:
    """``doc_id, part, failed`` for every document: the bits of the five filters it fails.

    Reads ``doc_id``, ``text`` and ``part``; null texts count as empty.  The fifth filter fails
    a text that is identical to one with a smaller ``doc_id``.  Rows without an id never fail
    it and never make others fail; rows repeated with the same id are treated alike.
    ``slots`` sets the size of the Bloom filter, which no result depends on.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("part").cast("string"))

    def judge(batches):
        for batch in cut(batches):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed_alone(texts)), text_hashes(texts)], ["doc_id", "part", "failed", "hash"])

    flags = stored(docs.mapInArrow(judge, "doc_id bigint, part string, failed bigint, hash bigint"))
    slots = slots or min(max(LEAST_SLOTS, SLOTS * flags.count()), MOST_SLOTS)
    crowded = spark.sparkContext.broadcast(crowded_counters(flags.where("doc_id is not null").select("hash"), slots))

    def crowd(hashes: pa.Array) -> pa.Array:
        at = probes(hashes, slots)
        return pa.array((crowded.value[at >> 3] >> (7 - (at & 7)) & 1).all(1))

    def maybe_repeated(batches):
        for batch in cut(batches):
            hashes = text_hashes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([c.filter(crowd(hashes)) for c in (batch.column("doc_id"), batch.column("text"), hashes)], ["doc_id", "text", "hash"])

    def marked(batches):
        for batch in batches:
            yield batch.append_column("again", crowd(batch.column("hash")))

    texts = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(maybe_repeated, "doc_id bigint, text string, hash bigint")
    first = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.min("hash").alias("hash"), F.lit(True).alias("first"))
    every = flags.mapInArrow(marked, "doc_id bigint, part string, failed bigint, hash bigint, again boolean")
    joined = every.join(stored(first.drop("text")), ["doc_id", "hash"], "left")
    later = F.col("doc_id").isNotNull() & F.col("again") & F.col("first").isNull()
    return joined.select("doc_id", "part", (F.col("failed") + F.when(later, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def _bits(letters: Column) -> Column:
    """The mask of the filters named in a text."""
    return reduce(add, (F.when(letters.contains(f), 1 << k).otherwise(0) for k, f in enumerate(FILTERS))).cast("bigint")


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the documents' masks.

    ``counts`` has ``part, failed, n, good, toxic``: how many documents of a part fail which
    filters, and how many of them are labelled good or toxic.  Per step: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail it but were removed earlier), ``unique_fails``
    (fail it alone), ``good_lost`` and ``toxic_lost`` (removed by it), and ``shapley``: what its
    filter removes in all orders together.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))).alias("step"))
    masks = steps.withColumns({"own": _bits(F.substring("filter_order", F.col("step"), F.lit(1))), "before": _bits(F.left("filter_order", F.col("step") - 1))})
    own, earlier = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    here = own & ~earlier

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("bigint")

    # With k fails, a filter among them comes first in one of k orders.
    share = F.when(own, F.col("n") * (len(orders) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("bigint")).otherwise(0)
    return masks.groupBy("part", "filter_order", "step").agg(
        total(~own & ~earlier).alias("kept"),
        total(here).alias("removed"),
        total(own & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(share).cast("bigint").alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", slots: int | None = None) -> DataFrame:
    """``audit_orders`` for the documents by the values of the column ``part`` (null counts as empty).

    ``labels`` has ``doc_id, quality, toxic``; of rows repeated with one id, any 1 counts.  A
    document without a label is neither good nor toxic.  No documents give no rows.
    """
    one = [F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(*one)
    failed = failed_filters(docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")), slots)
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    return audit_orders(failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(F.count("*").alias("n"), *sums))


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
