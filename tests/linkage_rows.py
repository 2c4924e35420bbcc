"""Rows of Spark jobs and of their reference SQL, made comparable."""

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    for t in ("roster", "deeds", "shard_manifest", "word_vectors"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql, cols):
    quoted = ", ".join(f'"{c}"' for c in cols)
    return sorted((tuple(norm(x) for x in r) for r in con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()), key=repr)
