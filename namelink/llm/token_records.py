"""Token ids of a corpus as files of length-delimited records, with an offset index.

``write_records`` sorts the documents by id, encodes each text and appends an end token,
and writes one record per document (framing: ``record_files``).  The files together are
one stream of ids in the documents' order.  The index, a Parquet table beside the files,
says where each record lies and how many ids come before it, so a reader can take the
records in any order: ``read_records`` reads whatever index rows it is given, in theirs.

Every attempt at a task writes a file of its own, and only the index says which files
count.  A file that a lost or repeated task left behind is therefore never read.

The files are opened in the tasks with Arrow's file systems, so the folder can lie in any
store that these know (a mounted path, HDFS, S3 or GCS).
"""

from __future__ import annotations

import itertools
import os
import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.byte_bpe import gather
from namelink.llm.record_files import framed, payloads
from namelink.llm.storage import stored
from namelink.llm.text_features import ascii_words
from namelink.llm.word_blocks import cut
from namelink.session import scratch_dir

END = 2
FILE_BYTES = 64 << 20
KNOWN_WORDS = 1_000_000
ENCODE_BYTES = 8 << 20
READ_BYTES = 8 << 20
INDEX = "doc_id bigint, file string, offset bigint, bytes bigint, n_tokens bigint, start bigint"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer ignores case and white space and never joins what stands on both sides
    of white space, nor a letter and a full stop or comma after it, so what lies between can
    be encoded apart.  A word of plain letters goes straight to the tokenizer's merges, as
    its other steps would not change it.  About ``KNOWN_WORDS`` words are remembered.
    """

    def __init__(self, tokenizer: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # a text cannot forge special tokens
        self.width = "<u2" if max(self.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4"
        self.end = end
        self.forget()

    def forget(self) -> None:
        self.place, self.ids, self.size = {}, np.array([self.end], self.width), [1]

    def _learn(self, word: str, ids: list[int], new: list[int]) -> None:
        self.place[word] = len(self.size)
        self.size.append(len(ids))
        new += ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids with the end token after them; a null text has the end token alone."""
        apart = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"([a-z])([.,;:!?]+)(\s|$)", r"\1 \2\3")
        lists = ascii_words(apart)
        at, coded = lists.offsets.to_numpy(), lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.place) + len(words) > KNOWN_WORDS:
            self.forget()
        merges, new, other = self.tokenizer.model.tokenize, [], []
        for word in words:
            if word not in self.place:
                if word.isascii() and word.isalpha():
                    self._learn(word, [token.id for token in merges(word)], new)
                else:
                    other.append(word)
        for some in itertools.batched(other, 10_000):
            for word, found in zip(some, self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)):
                self._learn(word, found.ids, new)
        flat, size = np.concatenate((self.ids, np.array(new, self.width))), np.array(self.size)
        self.ids = flat
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        picks = np.insert(places[coded.indices.to_numpy()], at[1:] - at[0], 0)
        ids = gather(flat, np.cumsum(size) - size, size, picks)
        ends = np.cumsum(size[picks])[at[1:] - at[0] + np.arange(len(texts))].tolist()
        return [ids[a:b] for a, b in itertools.pairwise([0, *ends])]


def write_records(docs: DataFrame, tokenizer: str, folder: str, end: int = END, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all documents' ids to ``folder``, which must be new, and return the index as read back.

    ``tokenizer`` is the text of a tokenizer file.  Reads ``doc_id`` and ``text``; other
    columns are ignored, whatever their names.  Records come in ascending order of
    ``doc_id``, then of the text; rows without an id come first.  A null text counts as
    empty.  Repeated rows get a record each.  A file holds about ``file_bytes`` of text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    files = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches):
        encoder, store, name, out, at, before = None, None, f"{uuid.uuid4().hex}.records", None, 0, 0
        for batch in cut(batches, ENCODE_BYTES):
            if out is None:
                encoder = WordEncoder(shared.value, end)
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            lists = encoder.encode(batch.column("text"))
            data, offsets = framed([ids.tobytes() for ids in lists])
            out.write(data)
            n = np.fromiter(map(len, lists), np.int64, len(lists))
            columns = [offsets + at, np.diff([*offsets, len(data)]), n, before + np.cumsum(n) - n]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([name] * len(n)), *map(pa.array, columns)], [c.split()[0] for c in INDEX.split(", ")])
            at, before = at + len(data), before + int(n.sum())
        if out is not None:
            out.close()

    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    index = stored(ordered.mapInArrow(write, INDEX))
    # One row per file reaches the driver, to add up the ids of the files before each.
    sums = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n")).collect()
    sums.sort(key=lambda r: (r.first is not None, r.first))
    before = itertools.accumulate((r.n for r in sums), initial=0)
    starts = spark.createDataFrame([(r.file, b) for r, b in zip(sums, before)], "file string, before bigint")
    whole = index.join(F.broadcast(starts), "file").withColumn("start", F.col("start") + F.col("before"))
    target = f"{folder}/index"
    whole.select(*(c.split()[0] for c in INDEX.split(", "))).write.parquet(target)
    return spark.read.schema(INDEX).parquet(target)


def shuffled(index: DataFrame, seed: int) -> DataFrame:
    """The index in a random order that depends on the seed alone; the files stay as they are."""
    return index.orderBy(F.xxhash64("start", F.lit(seed)), "start", "doc_id")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The ids of the given index rows, in their order: ``doc_id, start, ids array<int>``."""
    return _read(index, folder, "ids array<int>", pa.list_(pa.int32()), lambda ids: ids.astype(np.int32))


def record_digests(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the given index rows, from the files."""
    both = _read(index, folder, "found struct<n_tokens: bigint, ids_crc32: bigint>", pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]), lambda ids: {"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4"))})
    return both.select("doc_id", "start", "found.*")


def _read(index: DataFrame, folder: str, column: str, kind: pa.DataType, outcome: Callable) -> DataFrame:
    """One column made of each record's ids.  Records that follow one another are read in one piece."""

    def run(batches):
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column("file").dictionary_encode().indices.to_numpy()
            offset, size, n = (batch.column(c).to_numpy() for c in ("offset", "bytes", "n_tokens"))
            follows = (files[1:] == files[:-1]) & (offset[1:] == offset[:-1] + size[:-1])
            total = np.cumsum(size)
            breaks = np.flatnonzero(~follows | (np.diff(total // READ_BYTES) > 0)) + 1
            for a, b in itertools.pairwise([0, *breaks.tolist(), batch.num_rows]):
                if name != (wanted := batch.column("file")[a].as_py()):
                    if source is not None:
                        source.close()
                    name, source = wanted, store.open_input_file(f"{path}/{wanted}")
                data = memoryview(source.read_at(int(total[b - 1] - total[a] + size[a]), int(offset[a])))
                places = (offset[a:b] - offset[a]).tolist()
                found = payloads([data[p : p + s] for p, s in zip(places, size[a:b].tolist())])
                ids = [np.frombuffer(body, f"<u{len(body) // k}") for body, k in zip(found, n[a:b].tolist())]
                made = pa.array([outcome(x) for x in ids], kind)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], batch.column("start")[a:b], made], ["doc_id", "start", column.split()[0]])
        if source is not None:
            source.close()

    return index.select("doc_id", "file", "offset", "bytes", "n_tokens", "start").mapInArrow(run, f"doc_id bigint, start bigint, {column}")


def document_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as records under the lower-case word vocabulary, and read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = scratch_dir(spark, "token-records")
    index = write_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer, folder)
    return record_digests(index, folder)
