"""Intermediate tables that outlive the executors that made them."""

from pyspark.sql import DataFrame

from namelink.session import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
