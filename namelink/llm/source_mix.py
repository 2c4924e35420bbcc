"""A training stream in which sources appear at tempered weights.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised.  The exponent is found by bisection, as the
smallest that keeps a limit on repetition, or whose weights have no more than a wanted
entropy.  The stream is then laid out in blocks of a token budget: each source fills
its share of every block with its documents in random order, starting over in a new
order when all have been used.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.llm.storage import stored

SLICE_ROWS = 20_000
BLOCK_TOKENS = 10_000_000
STEPS = 15
ADDED = ("mix_weight", "mix_epoch", "mix_block", "mix_order")


class Mix(NamedTuple):
    exponent: float
    budget: float  # tokens of the stream
    norm: float  # sum of all tempered shares
    tokens: int


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def choose(sources: DataFrame, budget: float | None = None, max_repeats: float | None = None, entropy: float | None = None) -> Mix:
    """The smallest exponent in 0..1 that meets the targets, from a table with one row of ``tokens`` per source.

    Without a budget, the stream is just long enough to hold every document at least
    once.  Each step tries several exponents in one pass over the table.  Targets that no
    exponent meets raise a ``ValueError``.
    """
    rows = sources.where("tokens > 0")
    most = rows.agg(F.max("tokens").alias("most"), F.min("tokens").alias("least"), F.sum("tokens").alias("total")).first()
    if not most.total:
        return Mix(1.0, 0.0, 1.0, 0)
    total, most, least = most.total, most.most / most.total, most.least / most.total
    share = F.col("tokens") / float(total)

    def outcomes(exponents: list[float]) -> list[tuple[float, float, float, float]]:
        sums = rows.agg(*(f for a in exponents for f in (F.sum(share**a), F.sum(share**a * F.log(share)) * a))).first()
        out = []
        for a, norm, weighted in zip(exponents, sums[::2], sums[1::2]):
            length = budget or total * norm * most ** (1 - a)
            out.append((length * least ** (a - 1) / norm / total, math.log(norm) - weighted / norm, length, norm))
        return out

    def meets(outcome) -> bool:
        repeats, h, *_ = outcome
        return (max_repeats is None or repeats <= max_repeats * (1 + 1e-9)) and (entropy is None or h <= entropy + 1e-9)

    low, high = 0.0, 1.0
    if meets(outcomes([0.0])[0]):
        high = 0.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / (STEPS + 1) for i in range(1, STEPS + 1)]
        good = [a for a, o in zip(tried, outcomes(tried)) if meets(o)]
        new_high = good[0] if good else high
        low, high = max([low, *(a for a in tried if a < new_high)]), new_high
    outcome = outcomes([high])[0]
    if not meets(outcome):
        raise ValueError(f"no weights keep max_repeats={max_repeats}, entropy={entropy} with a budget of {budget} tokens")
    _, _, length, norm = outcome
    return Mix(high, length, norm, total)


def mix(
    docs: DataFrame,
    tokens: Column,
    source: str = "source",
    key: str = "doc_id",
    budget: float | None = None,
    max_repeats: float | None = 1.5,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as a mixed stream, with ``mix_weight``, ``mix_epoch``, ``mix_block`` and ``mix_order``.

    A document appears once per epoch; the last epoch of a source ends where its share of
    the budget does.  Reading by ``mix_block`` and ``mix_order`` gives the stream.  Null is
    a source of its own.  A source without tokens has no weight and appears once.  All
    columns stay; earlier ones with the names of the four new ones are replaced.
    """
    whole_row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    rows = docs.select(whole_row, docs[source].alias("_from"), docs[key].alias("_key"), tokens.alias("_tokens"))
    sources = stored(rows.groupBy(F.col("_from").alias("_source")).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")))
    plan = choose(sources, budget, max_repeats, entropy)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / float(max(plan.tokens, 1)), F.lit(plan.exponent)) / plan.norm).otherwise(0.0)
    shares = sources.withColumns({"mix_weight": weight, "_quota": weight * plan.budget, "_slices": F.ceil(F.col("rows") / SLICE_ROWS)})
    epochs = F.when(F.col("tokens") > 0, F.ceil(F.col("_quota") / F.col("tokens") - 1e-6)).otherwise(1).cast("int")

    def dealt(of: DataFrame) -> DataFrame:
        """Each document once per epoch, with its random place as a slice of its source and an order within."""
        of = of.join(shares, of["_from"].eqNullSafe(shares["_source"])).withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.greatest(epochs, F.lit(1)) - 1)))
        of = of.withColumn("mix_order", F.xxhash64("_key", F.col("mix_epoch"), F.lit(seed)))
        return of.withColumn("_slice", F.pmod(F.col("mix_order"), F.col("_slices")))

    slice_of = ["_source", "mix_epoch", "_slice"]
    before = Window.partitionBy("_source", "mix_epoch").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = dealt(rows.select("_key", "_from", "_tokens")).groupBy(*slice_of).agg(F.sum("_tokens").alias("_sum"))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).select(*(F.col(c).alias("s" + c) for c in slice_of), "_before")
    stream = dealt(rows)
    same = stream["_source"].eqNullSafe(slices["s_source"]) & (stream["mix_epoch"] == slices["smix_epoch"]) & (stream["_slice"] == slices["s_slice"])
    within = Window.partitionBy(*slice_of).orderBy("mix_order", "_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stream = stream.withColumn("_until", F.sum("_tokens").over(within)).join(slices, same)
    start = F.col("mix_epoch") * F.col("tokens") + F.col("_before") + F.col("_until") - F.col("_tokens")
    block = F.coalesce(F.floor(start / F.nullif(F.col("mix_weight") * float(block_tokens), F.lit(0.0))), F.lit(0))
    whole = F.lit(True) if budget is None else F.col("tokens") == 0
    kept = (F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ADDED)
    inside = (F.col("mix_epoch") == 0) & whole | (start < F.col("_quota") - 1e-3)
    return stream.where(inside).select(*kept, "mix_weight", "mix_epoch", block.alias("mix_block"), "mix_order")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """The mixed stream of all documents: which document comes in which block, without the texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix(stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words"))), F.col("n_words"))
