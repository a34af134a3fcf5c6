"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from factorpanel.session import checkpoint_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path, used by this call alone, below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    The result has no lineage behind it, so a lost executor costs one read, and
    each row is computed once however often the table is used.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with(df: DataFrame, ids: DataFrame, key: str = "doc_id", few: int = 1_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, which is stored and counted first.

    At most ``few`` ids are sent to all machines, so that ``df`` stays where it is. More
    are joined by a shuffle.
    """
    ids = stored(ids.select(key).distinct(), "ids")
    return df.join(F.broadcast(ids) if ids.count() <= few else ids, key, "left_semi")
