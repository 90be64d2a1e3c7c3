"""Tables that a job writes once to the shared checkpoint folder and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from scorecast.session import ensure_checkpoint_dir


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no earlier stage.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
