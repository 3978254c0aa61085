"""Tables kept between the steps of an operator, in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..storage import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes `df` as Parquet to a fresh shared folder and reads it back.

    The result no longer depends on earlier steps, so a lost executor costs only a reread.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
