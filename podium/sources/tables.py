"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium import schemas
from podium.functions.columns import clean_measure, clean_medal


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one ``<name>.parquet`` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (see :mod:`podium.schemas`)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def normalise_entries(raw: DataFrame) -> DataFrame:
    """Raw athlete entries with NaN measures and the ``NA`` medal marker turned into NULL.

    Nothing else changes: text is kept exactly as stored and repeated rows stay.
    """
    return raw.withColumns({
        "age": clean_measure("age"),
        "height": clean_measure("height"),
        "weight": clean_measure("weight"),
        "medal": clean_medal("medal"),
    })


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The athlete entries of ``data_dir``, normalised by :func:`normalise_entries`."""
    return normalise_entries(read_table(spark, data_dir, "athlete_events"))
