"""Corpus-wide word lookups that ship each distinct word once per block of documents.

Joining every word occurrence with a vocabulary table would shuffle many times the
text.  Here documents travel in blocks of some megabytes.  A block sends out its
distinct words, dealt into buckets by a hash of the word; a bucket sees every
occurrence of its words over all blocks and answers each block with one value per
word; the answers meet the block's texts again.  Words of a block are numbered
bucket by bucket, so an answer needs no copy of the words.

A block is named by a digest of its contents.  If a lost task runs again and cuts
other blocks, the names differ and the job fails instead of mixing answers.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 32 << 20
BUCKET_BYTES = 16 << 20
ROW = "block binary, bucket int, sizes binary, data binary"
ARROW_ROW = pa.schema([("block", pa.binary()), ("bucket", pa.int32()), ("sizes", pa.binary()), ("data", pa.binary())])


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets so that the words of one bucket fit a task, whatever the corpus holds."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(16, -(-total // BUCKET_BYTES))


def cut(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of at most about ``most`` bytes of text (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        part = total * -(-int(total[-1]) // most) // (int(total[-1]) + 1)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in itertools.pairwise(edges):
            yield batch.slice(a, b - a)


def pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def squeeze(data: bytes) -> bytes:
    return zlib.compress(data, 1)


def numbers(data: bytes, kind: str = "<u4") -> np.ndarray:
    """Numbers that were squeezed."""
    return np.frombuffer(zlib.decompress(data), kind)


def bytes_to_words(sizes: np.ndarray, data: bytes) -> list[bytes]:
    """Words from their lengths and their squeezed, joined bytes."""
    data, ends = zlib.decompress(data), np.cumsum(sizes, dtype=np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def index_words(texts: pa.Array, words_of: Callable, buckets: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words ordered by bucket, each bucket's first position, all word numbers, and where each text's start.

    ``words_of`` turns the column of texts into a list column of words.
    """
    lists = words_of(texts)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[order] = np.arange(len(words), dtype=np.int32)
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    at = lists.offsets.to_numpy()
    return [words[i] for i in order.tolist()], starts, rank[coded.indices.to_numpy()], at - at[0]


def block_name(batch: pa.RecordBatch) -> bytes:
    """The same 16 bytes for the same rows, wherever they are read."""
    digest = hashlib.blake2b(digest_size=16)
    for column in batch.columns:
        if pa.types.is_string(column.type):
            digest.update(np.asarray(pc.fill_null(pc.binary_length(column), -1)).tobytes())
            digest.update(b"".join(column.drop_null().cast(pa.binary()).to_pylist()))
        else:
            digest.update(repr(column.to_pylist()).encode())
    return digest.digest()


def text_rows(docs: DataFrame) -> DataFrame:
    """One row per block with its packed documents (bucket -1)."""

    def run(batches):
        for batch in cut(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block_name(batch)], pa.binary()), pa.array([-1], pa.int32()), pa.array([b""], pa.binary()), pa.array([pack(batch)], pa.binary())],
                schema=ARROW_ROW,
            )

    return docs.mapInArrow(run, ROW)


def word_rows(docs: DataFrame, words_of: Callable, buckets: int, extra: Callable | None = None) -> DataFrame:
    """One row per block and bucket with the block's distinct words.

    ``extra(batch, found, at, count)`` may return one number per word (for instance its
    count), appended to ``sizes``.
    """

    def run(batches):
        for batch in cut(batches):
            name = block_name(batch)
            words, starts, found, at = index_words(batch.column("text"), words_of, buckets)
            more = extra(batch, found, at, len(words)) if extra else None
            size = np.fromiter(map(len, words), "<u4", len(words))
            rows = []
            for p in np.flatnonzero(np.diff(starts)).tolist():
                a, b = int(starts[p]), int(starts[p + 1])
                counts = b"" if more is None else more[a:b].astype("<u4").tobytes()
                rows.append((name, p, squeeze(size[a:b].tobytes() + counts), squeeze(b"".join(words[a:b]))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), ARROW_ROW)], schema=ARROW_ROW)

    return docs.mapInArrow(run, ROW)


def answers_of(table: pa.Table) -> tuple[list[bytes], dict[int, tuple[bytes, bytes]]]:
    """A block's packed documents (more than one if equal blocks exist) and its answers by bucket."""
    packed, answers = [], {}
    for bucket, sizes, data in zip(*(table.column(c).to_pylist() for c in ("bucket", "sizes", "data"))):
        if bucket < 0:
            packed.append(data)
        else:
            answers[bucket] = (sizes, data)
    return packed, answers


def joined(answers: dict[int, tuple[bytes, bytes]], starts: np.ndarray, part: int) -> bytes:
    """The squeezed answers of all of a block's buckets, in the order of its words."""
    needed = np.flatnonzero(np.diff(starts)).tolist()
    if any(p not in answers for p in needed):
        raise RuntimeError("a block of documents was cut differently when its task ran again; run the job again on a stored table")
    return b"".join(zlib.decompress(answers[p][part]) for p in needed)
