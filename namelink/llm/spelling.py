"""Words of a corpus that are one typing error away from a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Near words are found without comparing all pairs, by asymmetric q-chunks: a word is
cut into two disjoint chunks, and one edit leaves one of them whole.  The other word must
hold that chunk among its grams, moved by one place at most, so only the grams at the same
distance from its start or its end count.  The shorter word gives the chunks, the longer
one the grams.

Thousands of words can share a chunk.  What is left beside it differs by the one edit, so
of its two parts one is whole again: a key holds the chunk and such a part.  Pairs that
share a key are verified by their edit distance.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.llm.components import broadcast_if_small
from namelink.llm.storage import stored
from namelink.llm.text_features import ascii_words
from namelink.llm.word_blocks import cut

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES = 10
COUNT_BYTES = 8 << 20


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: the runs of ``LETTERS`` in all texts, A-Z in lower case, and how often each occurs.

    Reads ``text``.  Null texts have no words.  Shorter words are left out.
    """

    def run(batches):
        for batch in cut(batches, COUNT_BYTES):
            spaced = pc.replace_substring_regex(pc.fill_null(batch.column("text"), ""), f"[^{LETTERS}]+", " ")
            counts = ascii_words(pc.ascii_lower(spaced)).flatten().value_counts()
            long = pc.greater_equal(pc.utf8_length(counts.field(0)), least_length)
            yield pa.RecordBatch.from_arrays([counts.field(0).filter(long), counts.field(1).filter(long)], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: Column, length: Column) -> list[Column]:
    """The keys under which a word of ``length`` characters meets its near words.

    Each holds one half of the word (the chunk) and one part of the other half.  For a
    word that is one character longer than ``length`` they are its grams in the places
    that the chunks can have moved to.
    """
    half = F.floor(length / 2).cast("int")
    late, early = F.floor((length - half) / 2).cast("int"), F.floor(half / 2).cast("int")
    return [
        F.left(word, half + late),
        F.concat_ws(" ", F.left(word, half), F.right(word, length - half - late)),
        F.concat_ws(" ", F.left(word, early), F.right(word, length - half)),
        F.right(word, length - early),
    ]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each in both directions: ``word, n, near, near_n``.

    ``words`` has distinct ``word`` of two or more characters and ``n``.
    """
    size = F.length("word")
    keyed = words.select("word", "n", size.alias("size"), F.explode(F.array(size, size - 1)).alias("length"))
    keyed = keyed.select("word", "n", "size", "length", F.posexplode(F.array(*_keys(F.col("word"), F.col("length")))).alias("kind", "key"))
    keyed = keyed.select("word", "n", "size", "length", "kind", F.xxhash64("length", "kind", "key").alias("key"))
    a = keyed.where("size = length").select("key", "kind", "length", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = keyed.select("key", F.col("size").alias("b_size"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = a.join(b, "key").where(((F.col("b_size") > F.col("length")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    # A pair can share several keys; it counts where it shares the first.
    same = F.zip_with(F.array(*_keys(F.col("a"), F.col("length"))), F.array(*_keys(F.col("b"), F.col("length"))), lambda x, y: x == y)
    pairs = pairs.where(F.array_position(same, F.lit(True)) == F.col("kind") + 1)
    there, back = (F.struct(*(F.col(c).alias(name) for c, name in zip(order, ("word", "n", "near", "near_n")))) for order in (("a", "a_n", "b", "b_n"), ("b", "b_n", "a", "a_n")))
    return pairs.select(F.inline(F.array(there, back)))


def group_spellings(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The form of every word: ``word, n, n_near, form, form_n, root``.

    ``form`` is the near word that occurs most often (the first in code-point order among
    equals) if it occurs at least ``times`` as often as the word, else null.  ``root`` is
    the last word when following forms.  ``times`` must be over 1, so that forms never run
    in a circle.  ``words`` has distinct ``word`` and ``n``; an empty table gives none.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = stored(near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))
    all_words = words.join(near, "word", "left")
    formed = F.col("near_n") >= times * F.col("n")
    all_words = stored(all_words.select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")))
    # Each round doubles the steps taken; a step multiplies the count, so there are few.
    roots = stored(all_words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return all_words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """``group_spellings`` of all words of the texts with enough characters and occurrences."""
    return group_spellings(count_words(docs, least_length).where(F.col("n") >= least_count), times)
