"""Byte-level BPE encoding and decoding over a corpus.

Texts are split into words; every distinct word of the corpus meets in one bucket and
is encoded there once; the ids go back to the blocks that hold the word and are put in
the order of its positions.  Decoding looks up each id's bytes in the rank table.

A word is a stretch between single spaces, with the space before it: the split pattern
always cuts there, and finding spaces is much faster than matching the pattern.  Texts
with longer white space are cut into the pattern's own matches.

The rank file (some hundred kilobytes, fixed by the tokenizer) is read on the driver
and sent to the tasks.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.word_blocks import ARROW_ROW, ROW, answers_of, bucket_count, bytes_to_words, index_words, joined, numbers, squeeze, text_rows, unpack, word_rows

# The split pattern that belongs to the rank files, and the same with white space
# spelt out, since regex libraries differ in what \s holds.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RE2_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
LOCAL_PATTERN = PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


# Marks a word that has no space before it.
BARE = "\x1a"
UNEVEN = f"{BARE}| [{RE2_SPACE}]|[{RE2_SPACE}] "


@lru_cache(1)
def splitter():
    return regex.compile(LOCAL_PATTERN)


def pre_tokens(text: str) -> list[str]:
    return splitter().findall(text)


def text_words(texts: pa.Array) -> pa.Array:
    """Each text's words, as a list column; a null text has none but the empty one."""
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(pc.binary_join_element_wise(BARE, texts, ""), " ")
    uneven = np.flatnonzero(pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False))
    if len(uneven):
        matches = [[BARE + m for m in pre_tokens(t)] for t in texts.take(pa.array(uneven)).to_pylist()]
        order = np.arange(len(texts))
        order[uneven] = len(texts) + np.arange(len(uneven))
        lists = pa.concat_arrays([lists, pa.array(matches, lists.type)]).take(pa.array(order))
    return lists


def plain(word: str) -> str:
    return word[1:] if word.startswith(BARE) else " " + word


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[p] : starts[p] + sizes[p]]`` of all picks, one after another."""
    n = sizes[picks]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[picks] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


def encode_corpus(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids array<int>``.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    A null text counts as empty and gives no ids.  Repeated rows give repeated rows.
    """
    return _assemble(docs, ranks, "doc_id bigint, ids array<int>", lambda ids, _: (ids.astype(np.int32),))


def encode_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """As ``encode_corpus``, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return _assemble(docs, ranks, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", _digests)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Texts of id lists (``doc_id, ids``), by joining the token-byte table: ``doc_id, text binary``.

    Empty and null lists give empty bytes; an id outside the table gives null.
    """
    spark = encoded.sparkSession
    table = F.broadcast(spark.createDataFrame([(r, bytearray(t)) for t, r in ranks.items()], "id int, token binary"))
    rows = encoded.select("doc_id", "ids").withColumn("row", F.monotonically_increasing_id())
    pieces = rows.select("row", "doc_id", F.posexplode_outer("ids").alias("at", "id")).join(table, "id", "left")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("at", F.hex("token").alias("token")))), lambda x: x.token)
    whole = F.count(F.when(F.col("at").isNotNull() & F.col("token").isNull(), 1)) == 0
    return pieces.groupBy("row", "doc_id").agg(F.when(whole, F.unhex(F.array_join(listed, ""))).alias("text")).drop("row")


def _digests(ids: np.ndarray, data: np.ndarray) -> tuple:
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(data.tobytes()).hexdigest()


def _assemble(docs: DataFrame, ranks: dict[bytes, int], schema: str, outcome) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    buckets = bucket_count(docs)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        current, known = None, {}
        for batch in batches:
            for block, bucket, sizes, data in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    current, known = bucket, {}
                lists = []
                for word in bytes_to_words(numbers(sizes), data):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(bpe.encode_ordinary(plain(word.decode())), "<u4").tobytes()
                    lists.append(ids)
                n = np.fromiter(map(len, lists), "<u4", len(lists)) // 4
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((block, bucket, squeeze(n.astype("<u4").tobytes()), squeeze(b"".join(lists))), ARROW_ROW)], schema=ARROW_ROW)

    words = word_rows(docs, text_words, buckets)
    answers = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, ROW)

    def put_back(table):
        packed, answers = answers_of(table)
        tokens = sorted(shared.value.items(), key=lambda item: item[1])
        rank = np.array([r for _, r in tokens])
        size = np.zeros(rank.max() + 1, np.int64)
        size[rank] = [len(t) for t, _ in tokens]
        begin, flat = np.cumsum(size) - size, np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        rows = []
        for data in packed:
            batch = unpack(data)
            _, starts, found, at = index_words(batch.column("text").combine_chunks(), text_words, buckets)
            n = np.frombuffer(joined(answers, starts, 0), "<u4").astype(np.int64)
            ids, first = np.frombuffer(joined(answers, starts, 1), "<u4"), np.cumsum(n) - n
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at, at[1:]):
                own = gather(ids, first, n, found[a:b])
                rows.append((doc_id, *outcome(own, gather(flat, begin, size, own))))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow) if rows else arrow.empty_table()

    kinds = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])
    return text_rows(docs).unionByName(answers).groupBy("block").applyInArrow(put_back, schema)


def document_tokens(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the multilingual byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_digests(docs, read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
