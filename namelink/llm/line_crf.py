"""Page furniture and machine junk, found line by line with a conditional random field.

A linear-chain CRF scores each line's style and how lines follow one another; Viterbi
decoding marks every line as content or boilerplate.  A document stays if enough of
its words lie in content lines and it passes two basic checks of length and repetition.

The CRF is fitted on a bounded sample of labelled documents.  A line counts as boilerplate
if it stands on many pages of the corpus whose main text differs, or if its document is
labelled low in quality; all other lines count as content.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.text_features import STYLE, ascii_words, count, labelled_texts, style
from namelink.llm.word_blocks import cut

TRAINING_DOCUMENTS = 1500
TRAINING_LINES = 50
CONTENT_SHARE = 0.5
PAGES = 5
MEASURES = (*STYLE, "first line", "last line")
SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


class LineCrf(NamedTuple):
    """Weights: ``emission`` (measures x 2) and ``transition`` (2 x 2); label 1 is content."""

    emission: np.ndarray
    transition: np.ndarray


def measures(lines: pa.ListArray, words: pa.Array | None = None) -> np.ndarray:
    """One row of ``MEASURES`` for every line of the documents."""
    at = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    edges = np.zeros((at[-1], 2))
    full = np.diff(at) > 0
    edges[at[:-1][full], 0] = edges[at[1:][full] - 1, 1] = 1
    return np.hstack((style(lines.flatten(), words), edges))


def page_furniture(docs: DataFrame, digests: set[bytes], pages: int = PAGES) -> set[bytes]:
    """Those of the MD5 digests whose lines stand in at least ``pages`` documents of the corpus.

    Documents with the same longest line count once, so that copies of one document do not
    turn its text into furniture.  The answer is no larger than the question.
    """
    wanted = docs.sparkSession.createDataFrame([(bytearray(d),) for d in digests], "digest binary")
    lines = F.split(F.col("text").cast("string"), "\n")
    longest = F.array_max(F.transform(lines, lambda line: F.struct(F.length(line), F.xxhash64(line))))
    held = docs.select(longest.alias("main"), F.explode(lines).alias("line")).select("main", F.unhex(F.md5("line")).alias("digest"))
    counts = held.join(F.broadcast(wanted), "digest").groupBy("digest").agg(F.count_distinct("main").alias("n"))
    return {bytes(r.digest) for r in counts.where(F.col("n") >= pages).collect()}


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineCrf:
    """Fit on about ``most`` labelled documents, by gradient ascent on the sequences' likelihood.

    Of a training document with over ``TRAINING_LINES`` lines, stretches of that many
    lines count as sequences of their own.  Without lines of both kinds, every line is content.
    """
    texts, quality = labelled_texts(docs, labels, "quality", most)
    lines = pc.split_pattern(texts, "\n")
    at = lines.offsets.to_numpy()
    digests = [hashlib.md5(line.encode()).digest() if line.strip() else None for line in lines.flatten().to_pylist()]
    common = page_furniture(docs, set(digests) - {None})
    content = np.repeat(quality > 0, np.diff(at)) & ~np.fromiter((d in common for d in digests), bool, len(digests))
    if content.all() or not content.any():
        return LineCrf(np.eye(len(MEASURES), 2, 1), np.zeros((2, 2)))
    x = measures(lines)
    runs = [(a, min(a + TRAINING_LINES, hi)) for lo, hi in zip(at, at[1:]) for a in range(lo, hi, TRAINING_LINES)]
    longest = max(b - a for a, b in runs)
    seq, mask, gold = np.zeros((longest, len(runs), len(MEASURES))), np.zeros((longest, len(runs), 1)), np.zeros((longest, len(runs), 2))
    for i, (a, b) in enumerate(runs):
        seq[: b - a, i], mask[: b - a, i], gold[: b - a, i] = x[a:b], 1, np.eye(2)[content[a:b].astype(int)]
    flat = seq.reshape(-1, len(MEASURES))
    pairs = np.einsum("tni,tnj->ij", gold[:-1], gold[1:])
    w, t = np.zeros((len(MEASURES), 2)), np.zeros((2, 2))
    scale_w, scale_t = np.full_like(w, 1e-6), np.full_like(t, 1e-6)
    for _ in range(80):
        marginal, expected = _marginals(seq @ w, t, mask)
        grad_w = flat.T @ ((gold - marginal) * mask).reshape(-1, 2) / len(runs) - 1e-3 * w
        grad_t = (pairs - expected) / len(runs) - 1e-2 * t
        scale_w += grad_w**2
        scale_t += grad_t**2
        w += 0.5 * grad_w / np.sqrt(scale_w)
        t += 0.5 * grad_t / np.sqrt(scale_t)
    return LineCrf(w, t)


def _marginals(e: np.ndarray, t: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's label probabilities and the expected label pairs (forward-backward)."""
    forward, backward = e.copy(), np.zeros_like(e)
    for i in range(1, len(e)):
        step = e[i] + np.logaddexp(forward[i - 1][:, :1] + t[0], forward[i - 1][:, 1:] + t[1])
        forward[i] = np.where(mask[i] > 0, step, forward[i - 1])
    for i in range(len(e) - 2, -1, -1):
        ahead = e[i + 1] + backward[i + 1]
        backward[i] = np.where(mask[i + 1] > 0, np.logaddexp(t[:, 0] + ahead[:, :1], t[:, 1] + ahead[:, 1:]), 0)
    total = np.logaddexp(forward[-1][:, :1], forward[-1][:, 1:])
    pair = np.exp(forward[:-1, :, :, None] + t + (e[1:] + backward[1:])[:, :, None, :] - total[None, :, :, None])
    return np.exp(forward + backward - total) * mask, (pair * mask[1:, :, :, None]).sum((0, 1))


def viterbi(emission: np.ndarray, transition: np.ndarray) -> list[bool]:
    """The likeliest labels of one document's lines; ties go to content."""
    (t00, t01), (t10, t11) = transition.tolist()
    back, best0, best1 = [], 0.0, 0.0
    for i, (e0, e1) in enumerate(emission.tolist()):
        if i:
            from0, from1 = best1 + t10 >= best0 + t00, best1 + t11 >= best0 + t01
            back.append((from0, from1))
            best0, best1 = (best1 + t10 if from0 else best0 + t00) + e0, (best1 + t11 if from1 else best0 + t01) + e1
        else:
            best0, best1 = e0, e1
    labels = [best1 >= best0]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def repeated_words(ids: np.ndarray, vocabulary: int) -> int:
    """Words lying in a window of three words that the text holds at least twice."""
    if len(ids) < 4:
        return 0
    pair = ids[:-2] * vocabulary + ids[1:-1]
    if vocabulary >= 1 << 21:
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair * vocabulary + ids[2:]
    order = np.argsort(window, kind="stable")
    ranked = window[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(ids) + 2, bool)
    hit = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(3):
        twice[hit + k] = True
    return int(twice.sum())


def judge_lines(docs: DataFrame, crf: LineCrf, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Line labels, basic measures and the verdict for every document (``SCHEMA``).

    Reads ``doc_id`` and ``text``.  Words are stretches without ASCII white space.  A
    document fails the basic checks with under 50 words, or if over half of them lie in
    repeated three-word windows.  Null and empty texts have no words and fail.
    """
    arrow = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64()), ("content_lines", pa.list_(pa.bool_()))])

    def run(batches):
        for batch in cut(batches):
            texts = pc.fill_null(batch.column("text"), "")
            lines = pc.split_pattern(texts, "\n")
            at, flat = lines.offsets.to_numpy(), lines.flatten()
            words = ascii_words(flat)
            begin = words.offsets.to_numpy().astype(np.int64)
            coded = words.flatten().dictionary_encode()
            ids, vocabulary = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
            emission = measures(lines, words) @ crf.emission
            per_line = np.diff(begin)
            line_id = flat.dictionary_encode().indices.to_numpy()
            chars = np.concatenate(([0], np.cumsum(pc.utf8_length(words.flatten()).to_numpy(), dtype=np.int64)))
            symbols = count(texts, r"[#*$%&|<>]")
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                a, b = at[i] - at[0], at[i + 1] - at[0]
                n, own = int(begin[b] - begin[a]), per_line[a:b]
                labels = viterbi(emission[a:b], crf.transition)
                share = float(own[labels].sum() / n) if n else 0.0
                full = line_id[a:b][own > 0]
                again = repeated_words(ids[begin[a] : begin[b]], vocabulary)
                failed = n < 50 or 100 * again > 50 * n
                rows.append((doc_id, n, int(chars[begin[b]] - chars[begin[a]]), int(symbols[i]), len(full) - len(set(full.tolist())), again, failed, not failed and share >= content_share, share, labels))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def document_verdicts(spark, tables_dir: str) -> DataFrame:
    """Verdicts on all documents, with a CRF fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_lines(docs, fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))).drop("content_lines")
