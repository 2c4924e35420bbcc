"""Record files: framing, checksums, order, and the ids against the tokenizer library."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from namelink.llm import record_files, token_records
from namelink.session import scratch_dir

SCHEMA = "doc_id bigint, text string, file string, start string, ids string"


def bitwise_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_of_many_parts():
    assert record_files.crc32c([b"123456789"]).tolist() == [0xE3069283]
    parts = [bytes((i * k) % 251 for i in range(n)) for k, n in enumerate((1, 2, 3, 4, 5, 255, 256, 257, 1000, 5000))]
    assert record_files.crc32c(parts).tolist() == [bitwise_crc(p) for p in parts]


def test_a_changed_bit_is_found():
    data, starts = record_files.framed([b"first record", b"second record"])
    assert [bytes(p) for p in record_files.payloads([data[: starts[1]], data[starts[1] :]])] == [b"first record", b"second record"]
    for at in (0, 9, 14, len(data) - 1):
        damaged = bytearray(data)
        damaged[at] ^= 4
        with pytest.raises(ValueError):
            record_files.payloads([memoryview(damaged)[: starts[1]], memoryview(damaged)[starts[1] :]])


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_records_hold_the_librarys_ids_in_order(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    texts = [None, "", " \n\t ", "It's ONE word, isn't it?!  Yes...\nnew line", "Straße Ünïcode été İ á ́b", "x,y.z 12,5 a.b. c;", "word " * 20000, "河の流れ。", "'s 't '' 's,", "It's"]
    rows = [(i * 3 % 10, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (3, "It's", None, None, None)]
    folder = scratch_dir(spark, "records-test")
    index = token_records.write_records(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, folder, file_bytes=30000)
    assert index.select("file").distinct().count() > 1
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, ids))
        start += len(ids)
    got = token_records.read_records(index.orderBy("start"), folder).collect()
    assert [(r.doc_id, r.start, r.ids) for r in got] == want
    mixed = token_records.read_records(token_records.shuffled(index, 1), folder).collect()
    assert [r.start for r in mixed] != [r[1] for r in want] and sorted((r.start, r.ids) for r in mixed) == [w[1:] for w in want]
    sums = {r.start: (r.n_tokens, r.ids_crc32) for r in token_records.record_digests(index, folder).collect()}
    assert sums == {s: (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))) for _, s, ids in want}


def test_no_documents(spark, tokenizer):
    folder = scratch_dir(spark, "records-test")
    index = token_records.write_records(spark.createDataFrame([], SCHEMA), tokenizer, folder)
    assert token_records.record_digests(index, folder).agg(F.count("*")).first()[0] == 0
