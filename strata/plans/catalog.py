"""Locating the input tables.

Inputs are Parquet tables named ``<name>.parquet`` under one folder: the raw
feeds (``order_status_log``, ``order_paid_log``, ``user_click_log``,
``user_register_log``, ``user_behavior``), the product table
``dim_product`` and the clinic tables (``patients``, ``departments``,
``doctors``, ``medicines``, ``visits``, ``prescriptions``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def job(fn):
    """Mark a function of ``(spark, folder)`` as a job: it runs with the
    session settings the jobs rely on (UTC time, ANSI arithmetic, adaptive
    execution), whatever session it is given."""
    import functools

    from strata.session import apply_required_conf

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs):
        apply_required_conf(spark)
        return fn(spark, folder, *args, **kwargs)

    return run
