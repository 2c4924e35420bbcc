"""Scoring texts with a class-based bigram model (Brown classes by exchange).

The probability of a word is that of its class after the previous class, times that of
the word within its class.  Both come from counts over all training texts, whose size
follows the corpus: word counts stay distributed and meet the texts block by block.

Classes are found by exchange over *keys*.  Every word holding at least one in
``KEY_SHARE`` of all tokens is a key of its own (so there are at most ``KEY_SHARE``);
all other words share ``ENDINGS`` keys by their last letters.  This bounds the table of
key pairs that the exchange needs, whatever the corpus holds.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.storage import stored
from namelink.llm.text_features import ascii_words
from namelink.llm.word_blocks import answers_of, bucket_count, bytes_to_words, cut, index_words, joined, numbers, squeeze, text_rows, unpack, word_rows

KEY_SHARE = 1000
ENDINGS = 256
CLASSES = 64
SMOOTHING = 0.1
TALLY = "block binary, bucket int, sizes binary, data binary, ending int, word binary, n bigint, v bigint"
TALLY_ARROW = pa.schema([("block", pa.binary()), ("bucket", pa.int32()), ("sizes", pa.binary()), ("data", pa.binary()), ("ending", pa.int32()), ("word", pa.binary()), ("n", pa.int64()), ("v", pa.int64())])


class ClassModel(NamedTuple):
    """``key_class`` maps the keys to classes: first the endings', then those of ``words``; class 0 is the text's end."""

    words: dict[bytes, int]
    key_class: np.ndarray
    step: np.ndarray  # log10 probability of a class after another
    size: np.ndarray  # denominators of the words' shares within the classes


def lower_words(texts: pa.Array) -> pa.Array:
    return ascii_words(pc.ascii_lower(pc.fill_null(texts, "")))


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def keys_of(words: list[bytes], own: dict[bytes, int]) -> np.ndarray:
    return np.fromiter((own[w] if w in own else ending(w) for w in words), np.int64, len(words))


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Training counts of every word, answered to each block, with sums per ending and the words frequent in their bucket."""

    def training_counts(batch, found, at, count):
        train = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(at))
        return np.bincount(found[train], minlength=count)

    def tally(table):
        total, rows = {}, []
        blocks = {}
        for block, sizes, data in zip(*(table.column(c).to_pylist() for c in ("block", "sizes", "data"))):
            length, count = numbers(sizes).reshape(2, -1)
            blocks[block] = (length, data)  # equal blocks count each time but get one answer
            for word, n in zip(bytes_to_words(length, data), count.tolist()):
                total[word] = total.get(word, 0) + n
        bucket = table.column("bucket")[0].as_py()
        for block, (length, data) in blocks.items():
            own = np.array([total[w] for w in bytes_to_words(length, data)], "<u8")
            rows.append((block, bucket, None, squeeze(own.tobytes()), None, None, None, None))
        seen = {w: n for w, n in total.items() if n}
        ends = np.fromiter(map(ending, seen), np.int64, len(seen))
        n = np.bincount(ends, np.fromiter(seen.values(), float, len(seen)), ENDINGS)
        rows += [(None, bucket, None, None, k, None, int(n[k]), int(v)) for k, v in enumerate(np.bincount(ends, minlength=ENDINGS)) if v]
        rows += [(None, bucket, None, None, None, w, c, 1) for w, c in seen.items() if c * KEY_SHARE >= n.sum()]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TALLY_ARROW)], schema=TALLY_ARROW)

    return word_rows(docs, lower_words, buckets, training_counts).groupBy("bucket").applyInArrow(tally, TALLY)


def count_pairs(docs: DataFrame, own: dict[bytes, int]) -> np.ndarray:
    """How often each key follows each other one in the training texts; the last key is the text's end."""
    end = ENDINGS + len(own)

    def run(batches):
        pairs = np.zeros((end + 1) ** 2, np.int64)
        for batch in cut(batches):
            words, _, found, at = index_words(batch.column("text"), lower_words, 1)
            if batch.num_rows:
                keys = np.insert(keys_of(words, own)[found] if len(found) else np.zeros(0, np.int64), at[1:], end)
                pairs += np.bincount(np.concatenate(([end], keys[:-1])) * (end + 1) + keys, minlength=len(pairs))
        full = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(pairs[full])], ["pair", "n"])

    sums = docs.where("not held_out").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((end + 1) ** 2)
    table[sums.column("pair").to_numpy()] = sums.column("n").to_numpy()
    return table.reshape(end + 1, end + 1)


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """Classes of the keys: each key in turn moves where the classes tell most about one another.

    The last key (the text's end) is alone in class 0.  Ties go to the lower class.
    """
    keys = len(pairs) - 1
    order = np.argsort(-pairs.sum(0)[:keys], kind="stable")
    of = np.zeros(keys + 1, np.int64)
    of[order] = 1 + np.arange(keys) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for k in order:
            old, self_pairs = of[k], pairs[k, k]
            member[k] = 0
            after, before = pairs[k] @ member, pairs[:, k] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            rows, columns, corner = table + after, table + before[:, None], np.diag(table)
            gain = (_plogp(rows) - _plogp(table)).sum(1) + (_plogp(columns) - _plogp(table)).sum(0)
            gain += _plogp(corner + after + before + self_pairs) + _plogp(corner) - _plogp(np.diag(rows)) - _plogp(np.diag(columns))
            left, right = table.sum(1), table.sum(0)
            gain -= _plogp(left + after.sum() + self_pairs) - _plogp(left) + _plogp(right + before.sum() + self_pairs) - _plogp(right)
            best = 1 + int(np.argmax(gain[1:]))
            moved += best != old
            of[k] = best
            member[k, best] = 1
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
        if not moved:
            break
    return of


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``.

    Reads ``doc_id``, ``text`` and ``held_out``; the model learns from the rest.  Words
    are lower-cased (A-Z) stretches without ASCII white space; each text ends in one more
    token.  A null text counts as empty.  ``base_score`` uses smoothed word shares alone.
    Unknown words keep the probability that smoothing leaves them in their class.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    buckets = bucket_count(docs)
    tallies = stored(count_words(docs, buckets))
    ends = docs.where("not held_out").count()
    endings = {r.ending: (r.n, r.v) for r in tallies.where("ending is not null").groupBy("ending").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()}
    tokens = sum(n for n, _ in endings.values()) + ends
    distinct = sum(v for _, v in endings.values()) + (ends > 0)
    frequent = tallies.where(F.col("word").isNotNull() & (F.col("n") * KEY_SHARE >= tokens)).select("word", "n").orderBy("word").collect()
    own = {bytes(r.word): ENDINGS + i for i, r in enumerate(frequent)}

    pairs = count_pairs(docs, own)
    key_class = exchange(pairs)
    n, v = np.zeros(len(key_class)), np.zeros(len(key_class))
    for k, (total, words) in endings.items():
        n[k], v[k] = total, words
    for r in frequent:
        k = own[bytes(r.word)]
        n[k], v[k] = r.n, 1
        n[ending(bytes(r.word))] -= r.n
        v[ending(bytes(r.word))] -= 1
    member = np.eye(CLASSES)[key_class]
    steps = member.T @ pairs @ member + SMOOTHING
    model = ClassModel(own, key_class, np.log10(steps / steps.sum(1, keepdims=True)), n @ member + SMOOTHING * (v @ member + 1))
    return _apply(docs, tallies, buckets, model, tokens, distinct, ends)


def _apply(docs: DataFrame, tallies: DataFrame, buckets: int, model: ClassModel, tokens: int, distinct: int, ends: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("perplexity", pa.float64())])
    floor = np.log10(tokens + SMOOTHING * (distinct + 1))

    def sums(values, at):
        total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        return total[at[1:]] - total[at[:-1]]

    def run(table):
        packed, answers = answers_of(table)
        tables = []
        for data in packed:
            batch = unpack(data)
            words, starts, found, at = index_words(batch.column("text").combine_chunks(), lower_words, buckets)
            count = np.frombuffer(joined(answers, starts, 1), "<u8").astype(np.float64)
            of_word = model.key_class[keys_of(words, model.words)]
            n = np.diff(at)
            base = sums(np.log10(count + SMOOTHING)[found], at) + np.log10(ends + SMOOTHING) - (n + 1) * floor
            chain = np.insert(of_word[found], at[1:], 0)
            steps = model.step[np.concatenate(([0], chain[:-1])), chain]
            within = np.log10((count + SMOOTHING) / model.size[of_word])
            value = sums(steps, at + np.arange(len(at))) + sums(within[found], at)
            known = sums((count > 0)[found], at).astype(np.int64) + (ends > 0)
            columns = [batch.column("doc_id"), batch.column("held_out"), n + 1, known, np.full(len(n), tokens), base, value, 10 ** (-value / (n + 1))]
            tables.append(pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], schema=schema))
        return pa.concat_tables(tables) if tables else schema.empty_table()

    answers = tallies.where("block is not null").select("block", "bucket", "sizes", "data")
    columns = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double"
    return text_rows(docs).unionByName(answers).groupBy("block").applyInArrow(run, columns)


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents; every tenth (by a hash of its id) is held out of the counts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
