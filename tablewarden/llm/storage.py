"""Shared storage for tables and files that outlive the tasks that wrote them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.config import run_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused folder under the cluster's checkpoint folder."""
    return run_folder(spark, purpose)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared folder and read back, which cuts its lineage."""
    folder = f"{new_folder(table.sparkSession, purpose)}/{uuid.uuid4().hex[:8]}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def with_others(table: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one column ``others``, where their names clash with nothing."""
    rest = [F.col(f"`{c}`") for c in table.columns if c not in used]
    return table.select(*used, (F.struct(*rest) if rest else F.lit(None).cast("string")).alias("others"))


def given_columns(table: DataFrame, used: tuple[str, ...]) -> list[Column]:
    """The columns of ``table`` as they were, taken from what :func:`with_others` made."""
    return [F.col(c) if c in used else F.col(f"others.`{c}`") for c in table.columns]
