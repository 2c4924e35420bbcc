"""Words and simple style measures of many texts at once, computed on Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the columns of ``style``, in order.
STYLE = ("constant", "length", "symbols", "capitals", "repeats", "sentence ends", "word length", "digits")


def ascii_words(texts: pa.Array) -> pa.Array:
    """List column of the stretches between ASCII white space; null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    at = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(before[at - at[0]], pa.int32()), flat.filter(full))


def count(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def style(texts: pa.Array, words: pa.Array | None = None) -> np.ndarray:
    """One row of measures per text, each about 0 to 3; empty texts give zeros but for the constant."""
    words = ascii_words(texts) if words is None else words
    at = words.offsets.to_numpy().astype(np.int64)
    ids = words.flatten().dictionary_encode().indices.to_numpy()
    n = np.diff(at)
    same = np.concatenate(([0, 0], np.cumsum(ids[1:] == ids[:-1])))[: len(ids) + 1]
    repeats = np.where(n > 1, same[at[1:]] - same[np.minimum(at[:-1] + 1, at[1:])], 0)
    size = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    each = np.maximum(n, 1)
    measures = (np.ones(len(n)), np.log1p(n) / 4, count(texts, r"[#*$%&|<>]") / each, count(texts, r"\p{Lu}\p{Lu}") / each, 2 * repeats / each, 4 * count(texts, r"[.!?](\s|$)") / each, size / each / 6, count(texts, "[0-9]+") / each)
    return np.minimum(np.column_stack(measures), 3.0)


def sample_rows(rows: DataFrame, key: str, most: int, total: int | None = None) -> DataFrame:
    """About ``most`` rows (all, if there are fewer), chosen by a hash of the key: the same at every run."""
    total = rows.count() if total is None else total
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * most / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[pa.Array, np.ndarray]:
    """At most about ``most`` labelled texts and their 0/1 labels, brought to the driver for fitting."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isNotNull())
    few = sample_rows(known, "doc_id", most).dropDuplicates(["doc_id"])
    table = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    texts = table.column("text").combine_chunks()
    return pc.fill_null(texts, ""), table.column("label").to_numpy().astype(np.int64)
