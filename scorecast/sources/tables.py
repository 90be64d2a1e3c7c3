"""Stored tables and models that the jobs hand to each other.

A stored table is a folder holding immutable versions plus a pointer log:
each write adds a new version folder and appends one pointer row, and a read
takes the newest version.  Rewriting a table therefore replaces what readers
see without deleting anything: earlier versions stay where they were, so no
job ever removes data it did not create in the same run.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.schemas import HISTORY_SCHEMA
from scorecast.session import fingerprint, work_dir

POINTER_SCHEMA = "version string"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, path: str, version: str) -> None:
    spark.createDataFrame([(version,)], POINTER_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{path}/_pointers")


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest published version of a stored table or model."""
    row = spark.read.schema(POINTER_SCHEMA).parquet(f"{path}/_pointers").agg(
        F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"nothing stored at {path}")
    return row["v"]


def write_table(df: DataFrame, path: str) -> str:
    """Store ``df`` as a new version of the table at ``path``; returns the version."""
    version = _new_version()
    df.write.mode("errorifexists").parquet(f"{path}/v/{version}")
    _publish(df.sparkSession, path, version)
    return version


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest version of a stored table."""
    location = f"{path}/v/{latest_version(spark, path)}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(location)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether something was stored at ``path``; any other read error is raised."""
    try:
        latest_version(spark, path)
        return True
    except FileNotFoundError:
        return False
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; one that was never written gives an empty table of ``schema``."""
    if is_stored(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored customer history, empty when it has not been written."""
    return read_table_or_empty(spark, path, HISTORY_SCHEMA)


def save_model(spark: SparkSession, model, path: str) -> str:
    """Save a fitted pipeline as a new version at ``path``."""
    version = _new_version()
    model.write().save(f"{path}/v/{version}")
    _publish(spark, path, version)
    return version


def load_model(spark: SparkSession, path: str):
    """Load the newest saved version of a pipeline."""
    from pyspark.ml import PipelineModel
    return PipelineModel.load(f"{path}/v/{latest_version(spark, path)}")


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its output for an input folder; a rerun replaces it."""
    source = os.path.abspath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    return work_dir(spark, "jobs", f"{name}-{fingerprint(source)}")


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of a table's files."""
    files = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path", "length", "modificationTime").alias("h"))
    row = files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(20,0)"))).first()
    return fingerprint(*row)
