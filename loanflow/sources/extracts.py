"""Reading the extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.sources.schemas import SCHEMAS


def extract_path(base: str, name: str) -> str:
    """Location of one extract under a base folder (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(base, name))


def stream_extract(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one extract with its declared schema.

    The file source watches a folder or a glob; a glob that names the extract
    also works when the extract is a single file rather than a folder of parts.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = extract_path(base, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class Extracts:
    """Lazy access to the extracts of one folder: ``Extracts(spark, base).queue_history``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_extract(self.spark, self.base, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def codes(code_list: DataFrame, code_set: str) -> DataFrame:
    """Rows of one code set: ``code_id, type_id, name, is_applicant``.

    The code list is a small fixed lookup with one row per (code_set, code_id),
    so joins to it never multiply rows and Spark broadcasts it by size.
    """
    return code_list.where(F.col("code_set") == F.lit(code_set)).select("code_id", "type_id", "name", "is_applicant")


def keys_equal(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equality of the named key columns of two aliased frames."""
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond
