"""Fuzzy (word-vector) linkage jobs.  Each takes ``(spark, tables_dir)``.

Roster names and cleaned first-seller names are embedded as sums of pretrained
token vectors; managers are then matched to sellers whose vectors lie within
cosine distance 0.2.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import any_marker, before_first, name_tokens
from namelink.functions.vectors import cosine_distance, is_zero
from namelink.operators import clean, embed, rules
from namelink.plans import linkage
from namelink.session import checkpoint_root
from namelink.sources import tables


def vocabulary(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    accepted, _ = embed.validate_vocabulary(tables.read_word_vectors_table(spark, tables_dir))
    first = accepted.select("dim").limit(1).collect()
    return accepted, int(first[0]["dim"]) if first else 0


def load_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary as ``(token, vector as doubles, dim)``; bad vectors are left out."""
    return vocabulary(spark, tables_dir)[0]


def rejected_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens left out of the vocabulary, with the reason."""
    return embed.validate_vocabulary(tables.read_word_vectors_table(spark, tables_dir))[1]


def embeddable_sellers(deeds: DataFrame) -> DataFrame:
    """First sellers the vector matcher embeds: one row per record, organisations removed.

    The filters look at one row only and rows sharing a record number are exact
    copies, so rows are filtered and cut to ``(record_number, source_file, name)``
    before the ``distinct``: the shuffle carries the short name only.
    """
    s1, s2 = F.col("sellername1"), F.col("sellername2")
    keep = (
        ~any_marker(s1, [rules.GOVERNMENT_MARKER], "contains")
        & ~(s2.isNull() & any_marker(s1, rules.SOLE_ORG_SELLER_SUFFIXES_SHORT, "endswith"))
        & s1.isNotNull()
    )
    return (
        deeds.filter(keep)
        .select("record_number", "source_file", before_first("sellername1", "&").alias("name"))
        .distinct()
    )


def seller_name_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab, dim = vocabulary(spark, tables_dir)
    deeds = tables.read_deeds(spark, tables_dir)
    # Sellers never outnumber deed rows, and Parquet counts rows from its footers.
    named = embed.embed_column(embeddable_sellers(deeds), "name", vocab, dim, most_rows=deeds.count())
    return named.select("record_number", "source_file", "name", "vector", "is_empty")


def roster_name_vectors(spark: SparkSession, tables_dir: str, vocab: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Each vector-matcher roster name embedded; ``vocab`` is ``(table, dim)``, the pretrained one by default."""
    vocab, dim = vocab or vocabulary(spark, tables_dir)
    roster = clean.parse_flagged_roster_names(tables.read_roster_table(spark, tables_dir)).select("obs_manager", "managername")
    return embed.embed_column(roster, "managername", vocab, dim)


def _embedded(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col("is_empty") == 0).select(key, "vector")


def _seller_names(spark: SparkSession, tables_dir: str, vocab: tuple[DataFrame, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Embeddable seller rows and their distinct names with non-zero vectors.

    Equal texts have equal vectors, so each distinct name is embedded and
    compared once however many records carry it.
    """
    vocab, dim = vocab or vocabulary(spark, tables_dir)
    deeds = tables.read_deeds(spark, tables_dir)
    sellers = embeddable_sellers(deeds)
    names = embed.embed_texts(sellers, "name", vocab, dim, most_rows=deeds.count()).filter(~is_zero("vector"))
    return sellers, names.select(F.col("_text").alias("name"), "vector")


def _expand_to_records(name_pairs: DataFrame, sellers: DataFrame) -> DataFrame:
    """Name pairs to record pairs: every record whose name is the pair's name."""
    records = sellers.select("name", "record_number")
    return name_pairs.join(records, "name").select("obs_manager", "record_number", "distance")


def cosine_pairs(spark: SparkSession, tables_dir: str, vocab: tuple[DataFrame, int] | None = None) -> DataFrame:
    """All manager-seller pairs within cosine distance 0.2, compared exhaustively.

    Managers are compared with each distinct seller name once; the name pairs are
    then expanded to every record carrying that name.
    """
    vocab = vocab or vocabulary(spark, tables_dir)
    sellers, names = _seller_names(spark, tables_dir, vocab)
    pairs = embed.cosine_join(
        _embedded(roster_name_vectors(spark, tables_dir, vocab), "obs_manager"),
        names.withColumnRenamed("name", "_name"),
        threshold=0.2,
        right_key="_name",
    ).withColumnRenamed("_name", "name")
    return _expand_to_records(pairs, sellers)


def cosine_pairs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most pairs within cosine distance 0.2, found with LSH instead of all comparisons."""
    sellers, names = _seller_names(spark, tables_dir)
    pairs = embed.cosine_join_lsh(
        _embedded(roster_name_vectors(spark, tables_dir), "obs_manager"),
        names,
        left_key="obs_manager",
        right_key="name",
        threshold=0.2,
    )
    return _expand_to_records(pairs, sellers)


def cosine_to_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every embeddable seller to the first embeddable roster name's vector."""
    probe = (
        _embedded(roster_name_vectors(spark, tables_dir), "obs_manager")
        .orderBy("obs_manager")
        .limit(1)
        .collect()
    )
    sellers = _embedded(seller_name_vectors(spark, tables_dir), "record_number")
    if not probe:
        return sellers.select(
            F.lit(None).cast("bigint").alias("probe_obs_manager"), "record_number", F.lit(None).cast("double").alias("distance")
        ).limit(0)
    p = F.array(*[F.lit(float(x)) for x in probe[0]["vector"]])
    return sellers.select(
        F.lit(probe[0]["obs_manager"]).cast("bigint").alias("probe_obs_manager"),
        "record_number",
        cosine_distance("vector", p).alias("distance"),
    )


def link_by_vector_from(managers: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per embedded manager with its matching seller records and a status."""
    grouped = pairs.groupBy("obs_manager").agg(F.array_sort(F.collect_set("record_number")).alias("match_records"))
    out = managers.join(grouped, "obs_manager", "left").withColumn(
        "match_records", F.coalesce("match_records", F.array().cast("array<bigint>"))
    )
    count = F.size("match_records")
    return out.select(
        "obs_manager",
        "managername",
        "match_records",
        count.cast("int").alias("match_count"),
        F.when(count == 0, "no_match").when(count == 1, "single").otherwise("multiple").alias("status"),
    )


def link_by_vector(spark: SparkSession, tables_dir: str, vocab: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Per embeddable roster manager, the seller records within cosine distance 0.2 and a status."""
    vocab = vocab or vocabulary(spark, tables_dir)
    managers = roster_name_vectors(spark, tables_dir, vocab).filter(F.col("is_empty") == 0).select("obs_manager", "managername")
    return link_by_vector_from(managers, cosine_pairs(spark, tables_dir, vocab))


def managers_without_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managers the vector matcher leaves out because their name cannot be embedded."""
    return roster_name_vectors(spark, tables_dir).filter(F.col("is_empty") == 1).select("obs_manager", "managername")


def vector_match_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = F.col("status")
    return link_by_vector(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("embedded_managers"),
        F.count_if(status == "multiple").alias("multiple"),
        F.count_if(status.isin("single", "multiple")).alias("matched"),
        F.count_if(status == "no_match").alias("unmatched"),
    )


def unembeddable_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster and seller names with an all-zero vector, with the tokens the vocabulary lacks."""
    vocab, _ = vocabulary(spark, tables_dir)
    roster = roster_name_vectors(spark, tables_dir).filter(F.col("is_empty") == 1).select(
        F.lit("roster").alias("side"), F.col("obs_manager").alias("id"), F.col("managername").alias("name")
    )
    sellers = seller_name_vectors(spark, tables_dir).filter(F.col("is_empty") == 1).select(
        F.lit("seller").alias("side"), F.col("record_number").alias("id"), "name"
    )
    rows = roster.unionByName(sellers).withColumn("_key", F.struct("side", "id"))
    return embed.missing_tokens(rows, "_key", "name", vocab).select("side", "id", "name", "missing_tokens")


def first_unembeddable_sellers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return (
        seller_name_vectors(spark, tables_dir)
        .filter(F.col("is_empty") == 1)
        .orderBy("record_number")
        .limit(n)
        .select("record_number", "source_file", "name")
    )


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name token: roster rows and seller rows holding it, and whether the vocabulary knows it."""
    vocab, _ = vocabulary(spark, tables_dir)
    roster = roster_name_vectors(spark, tables_dir).select(
        F.explode(F.array_distinct(name_tokens("managername"))).alias("token"), F.lit(1).alias("r"), F.lit(0).alias("s")
    )
    sellers = seller_name_vectors(spark, tables_dir).select(
        F.explode(F.array_distinct(name_tokens("name"))).alias("token"), F.lit(0).alias("r"), F.lit(1).alias("s")
    )
    counts = roster.unionByName(sellers).groupBy("token").agg(
        F.sum("r").cast("bigint").alias("roster_rows"), F.sum("s").cast("bigint").alias("seller_rows")
    )
    known = vocab.select(F.col("token").alias("_tok"), F.lit(True).alias("_known"))
    return counts.join(known, counts["token"] == known["_tok"], "left").select(
        "token", "roster_rows", "seller_rows", F.coalesce("_known", F.lit(False)).alias("in_vocabulary")
    )


def vector_vs_scored_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy pairs against graded seller surname matches, pair by pair."""
    vec = cosine_pairs(spark, tables_dir).select("obs_manager", "record_number", "distance", F.lit(True).alias("_v"))
    scored = (
        linkage.link_scored(spark, tables_dir)
        .filter(F.col("sellerORowner") == "seller")
        .groupBy("obs_manager", "record_number")
        .agg(F.min("Scoring").cast("int").alias("best_score"))
    )
    return vec.join(scored, ["obs_manager", "record_number"], "full_outer").select(
        "obs_manager",
        "record_number",
        F.coalesce("_v", F.lit(False)).alias("in_vector"),
        "best_score",
        "distance",
    )


def train_name_token_vectors(
    spark: SparkSession,
    tables_dir: str,
    dim: int = 50,
    window: int = 3,
    min_count: int = 1,
    iterations: int = 1,
    seed: int = 42,
    partitions: int = 8,
) -> DataFrame:
    """Train token vectors on the names themselves, an alternative vocabulary for fuzzy matching.

    Each embeddable seller name and each roster name is a sentence of lower-cased
    tokens.  Spark ML's Word2Vec learns one vector per token occurring at least
    ``min_count`` times; the result has the vocabulary table's shape
    ``(token, vector, dim)`` plus the token's occurrence count, so it can replace
    the pretrained vocabulary in the embedding jobs.
    """
    sellers = embeddable_sellers(tables.read_deeds(spark, tables_dir)).select(name_tokens("name").alias("tokens"))
    roster = clean.parse_flagged_roster_names(tables.read_roster_table(spark, tables_dir)).select(
        name_tokens("managername").alias("tokens")
    )
    sentences = sellers.unionByName(roster).filter(F.size("tokens") > 0)
    model = Word2Vec(
        vectorSize=dim,
        windowSize=window,
        minCount=min_count,
        maxIter=iterations,
        seed=seed,
        numPartitions=partitions,
        inputCol="tokens",
        outputCol="_v",
    ).fit(sentences)
    counts = sentences.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    vectors_ = model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))
    return vectors_.join(counts, "token").select("token", "vector", F.lit(dim).alias("dim"), "occurrences")
