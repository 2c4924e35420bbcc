"""Language of whole texts: first the family, then the language within it.

Linear support vector machines on hashed letter trigrams separate each pair of
families, and each pair of languages of one family.  They are fitted on a bounded
sample with equally many texts per language.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.word_blocks import cut

SAMPLE_TEXTS = 4000
SLOTS = 1 << 13
UNDETERMINED = "und"
# Families of ISO 639-1 languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
}


class Machine(NamedTuple):
    """Separates ``left`` (positive) from ``right``: trigram weights and a constant."""

    left: str
    right: str
    weights: np.ndarray
    constant: float


class LanguageModel(NamedTuple):
    family: dict[str, str]
    between: list[Machine]
    within: dict[str, list[Machine]]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all letter trigrams (of bytes) of a column of texts, and where each text's start; one row more."""
    clean = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")
    clean = pc.cast(pc.binary_join_element_wise(" ", clean, "  ", ""), pa.large_binary())
    at = np.frombuffer(clean.buffers()[1], np.int64)[clean.offset : clean.offset + len(clean) + 1]
    data = np.frombuffer(clean.buffers()[2] or b"", np.uint8)[at[0] : at[-1]].astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return (code >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.int32), at - at[0]


def frequencies(texts: pa.Array) -> np.ndarray:
    """Trigram shares of each text, scaled by a hundred."""
    slots, at = trigrams(texts)
    rows = [np.bincount(slots[a : b - 2], minlength=SLOTS) / max(b - a - 2, 1) for a, b in zip(at, at[1:])]
    return 100 * np.array(rows, np.float32).reshape(-1, SLOTS)


def _separate(x: np.ndarray, y: np.ndarray, left: str, right: str) -> Machine:
    """Squared-hinge linear SVM by accelerated gradient descent; ``y`` is 1 or -1, both sides weigh the same."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = v = np.zeros(SLOTS, np.float32)
    c = d = 0.0
    step = 1 / (2 * float((share * ((x**2).sum(1) + 1)).sum()) + 1e-4)
    for k in range(300):
        slack = np.maximum(1 - y * (x @ v + d), 0)
        pull = 2 * share * slack * y
        w_new, c_new = v + step * (x.T @ pull - 1e-4 * v), d + step * pull.sum()
        momentum = k / (k + 3)
        v, d = w_new + momentum * (w_new - w), c_new + momentum * (c_new - c)
        w, c = w_new, c_new
    return Machine(left, right, 100 * w, float(c))


def fit(docs: DataFrame, most: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on rows with ``text`` and a non-null ``lang``, at most about ``most``, shared equally among languages."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = max(most // max(len(counts), 1), 1)
    chance = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(each / n, 1.0)))) if counts else None
    few = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < chance[F.col("lang")] * (1 << 30)) if counts else known
    sample = few.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    langs = np.array(sample.column("lang").to_pylist(), object)
    x = frequencies(sample.column("text").combine_chunks()) if len(langs) else np.zeros((0, SLOTS), np.float32)
    listed = {lang: name for name, members in FAMILIES.items() for lang in members.split()}
    family = {lang: listed.get(lang, lang) for lang in sorted(set(langs))}
    group = np.array([family[lang] for lang in langs], object)

    def machines(names, of):
        return [_separate(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32), a, b) for a, b in itertools.combinations(names, 2) for rows in [(of == a) | (of == b)]]

    families = sorted(set(family.values()))
    return LanguageModel(family, machines(families, group), {f: machines([m for m in family if family[m] == f], langs) for f in families})


def _vote(names: list[str], machines: list[Machine], slots: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each text's mean confidence in each name over the machines that know it."""
    votes = np.zeros((len(at) - 1, len(names)))
    size = np.maximum(at[1:] - at[:-1] - 2, 1)
    for m in machines:
        total = np.concatenate(([0.0], np.cumsum(m.weights[slots], dtype=np.float64)))
        margin = (total[np.maximum(at[1:] - 2, at[:-1])] - total[at[:-1]]) / size + m.constant
        sure = 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))
        votes[:, names.index(m.left)] += sure
        votes[:, names.index(m.right)] += 1 - sure
    return votes / max(len(names) - 1, 1) if machines else votes + 1


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    ``und`` with score 0 where the text is null or has no letters, or the model knows no language.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    families = list(model.within)

    def run(batches):
        for batch in cut(batches):
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            slots, at = trigrams(texts)
            pred, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if families:
                first = _vote(families, model.between, slots, at)
                best = first.argmax(1)
                for k, name in enumerate(families):
                    members = [m for m in model.family if model.family[m] == name]
                    votes = _vote(members, model.within[name], slots, at)
                    rows = lettered & (best == k)
                    pred[rows] = np.array(members, object)[votes.argmax(1)][rows]
                    score[rows] = (first[:, k] * votes.max(1))[rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(score)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Languages of all documents; every fifth (by a hash of its id) is held out of fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify(docs, fit(docs.where(~fold))).withColumn("held_out", fold).select("doc_id", "held_out", "lang_pred", "score")
