"""Declared schemas of the governed tables and their typed scans.

Schemas are fixed and declared up front, never inferred.  A scan selects
the declared columns by name, so Catalyst prunes every other column at the
Parquet reader and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROW_STRUCT = ("fio: STRING, dept_name: STRING, dept_no: INT, share: DECIMAL(6,2), "
              "position: STRING, descriptor: STRING")

SCHEMAS: dict[str, str] = {
    "employees": "fio STRING",
    "departments": ("dept_name STRING, dept_no INT, head_fio STRING, positions_total DECIMAL(6,2), "
                    "wage_fund DECIMAL(14,2), positions_occupied DECIMAL(6,2)"),
    "auth_user": "login_name STRING, fio STRING",
    "memberships": "login_name STRING, role STRING",
    "grants": ("seq BIGINT, effect STRING, grantee STRING, object STRING, action STRING, "
               "columns ARRAY<STRING>"),
    "employment": ("seq BIGINT, fio STRING, dept_name STRING, dept_no INT, share DECIMAL(6,2), "
                   "position STRING, descriptor STRING"),
    "appointment_feed": ("row_no BIGINT, fio STRING, dept_name STRING, dept_no STRING, share STRING, "
                         "position STRING, descriptor STRING, source_file STRING"),
    "write_requests": ("request_id BIGINT, ts TIMESTAMP, actor STRING, op STRING, "
                       "target STRUCT<fio: STRING, dept_no: INT, position: STRING>, "
                       f"set_columns ARRAY<STRING>, new_row STRUCT<{ROW_STRUCT}>"),
    "request_batches": "request_id BIGINT, batch_id BIGINT",
    "login_requests": "request_no BIGINT, login_name STRING, fio STRING",
    "row_changes": ("change_id BIGINT, ts TIMESTAMP, actor STRING, op STRING, "
                    f"before STRUCT<{ROW_STRUCT}>, after STRUCT<{ROW_STRUCT}>"),
}

ROW_COLUMNS = ["fio", "dept_name", "dept_no", "share", "position", "descriptor"]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one governed table stored as ``<root>/<name>.parquet``.

    Columns are selected and cast to the declared schema by name; a cast to
    the type already stored is removed by the optimizer, so pushdown and
    pruning still reach the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = schema_of(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily scanned governed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
