"""Document quality from its own text and from the sites it comes from.

A logistic classifier gives each document's evidence.  The mean evidence of a host,
and of a path within it, becomes a rate of good documents; rates of sites with few
documents are drawn to the rate above them (path to host, host to all), as strongly
as the spread between hosts suggests.  A document's final odds are its own, moved by
how far its path's rate lies from the overall rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.components import broadcast_if_small
from namelink.llm.storage import stored
from namelink.llm.text_features import STYLE, labelled_texts, style

TRAINING_DOCUMENTS = 4000
TEXTS_AT_ONCE = 500


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of a logistic model of quality 1, fitted by Newton steps on about ``most`` labelled documents.

    Without labels of both kinds the weights are zero: nothing speaks against a document.
    """
    texts, quality = labelled_texts(docs, labels, "quality", most)
    w = np.zeros(len(STYLE))
    if len(set(quality.tolist())) < 2:
        return w
    x = style(texts)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (quality - p) - w)
    return w


def text_evidence(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Log odds of each text, measured a few at a time: their words take several times the space of the texts."""
    parts = [style(texts.slice(i, TEXTS_AT_ONCE)) @ weights for i in range(0, len(texts), TEXTS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def with_site_quality(docs: DataFrame, weights: np.ndarray, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good.

    ``host`` and ``path`` name the columns that say where a document comes from; null is
    a site of its own.  A null text counts as empty.  All rows and columns stay, but for an
    earlier ``quality``, which is replaced.
    """

    @F.arrow_udf("double")
    def evidence(text: pa.Array) -> pa.Array:
        return pa.array(text_evidence(text, weights))

    good = F.expr("1 / (1 + exp(-_evidence))")
    sites = docs.select(F.col(host).alias("_host"), F.col(path).alias("_path"), evidence("text").alias("_evidence"))
    paths = stored(sites.groupBy("_host", "_path").agg(F.sum(good).alias("_good"), F.count("*").alias("_n")))
    hosts = paths.groupBy("_host").agg(F.sum("_good").alias("_host_good"), F.sum("_n").alias("_host_n"))
    total = hosts.agg(
        (F.sum("_host_good") / F.sum("_host_n")).alias("rate"),
        F.sum(F.col("_host_good") ** 2 / F.col("_host_n")).alias("squares"),
        F.sum("_host_n").alias("n"),
    ).first()
    rate = min(max(total.rate if total.rate is not None else 0.5, 1e-3), 1 - 1e-3)
    spread = max((total.squares or 0.0) / (total.n or 1) - rate**2, 1e-4)
    strength = max(rate * (1 - rate) / spread - 1, 1.0)
    host_rate = (F.col("_host_good") + strength * rate) / (F.col("_host_n") + strength)
    path_rate = (F.col("_good") + strength * F.col("_host_rate")) / (F.col("_n") + strength)
    hosts = hosts.withColumn("_host_rate", host_rate).withColumnRenamed("_host", "_of")
    offsets = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).select("_host", "_path", (F.log(path_rate / (1 - path_rate)) - float(np.log(rate / (1 - rate)))).alias("_offset"))
    offsets = broadcast_if_small(stored(offsets))
    joined = docs.join(offsets, docs[host].eqNullSafe(offsets["_host"]) & docs[path].eqNullSafe(offsets["_path"]), "left")
    odds = evidence(docs["text"]) + F.coalesce("_offset", F.lit(0.0))
    return joined.select(*(docs[c] for c in docs.columns if c != "quality"), (1 / (1 + F.exp(-odds))).alias("quality"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of all documents by source and language, and whether they are good enough to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_site_quality(docs, weights).select("doc_id", "source", "lang", "quality", (F.col("quality") >= 0.5).alias("kept"))
