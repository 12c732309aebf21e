"""The run-once Games results batch job.

Reads entries, regions and standings; cleans weight and height (age is left as it is);
derives medal regions, the integrated medal table and featured entries; writes all four as
folders of gzipped CSV files with a header (a rerun overwrites each; no index column; full precision).

Entries are cleaned and featured once into one wide stored table, and every output is a scan of the
columns it needs from there. The inputs may be any tables, or the CSV files of :func:`read_csv_inputs`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import schemas
from podium.functions.columns import clean_measure
from podium.operators.lookup import materialize
from podium.plans.entries import clean_entries
from podium.plans.medals import add_features, integrate_medals, medal_regions
from podium.sources.files import write_csv
from podium.sources.records import scan_records, write_records
from podium.sources.tables import normalise_entries

#: The encoding of each input file of the job; standings come from an older system.
CSV_INPUTS = {"athlete_events": "UTF-8", "noc_regions": "UTF-8", "medal_standings": "ISO-8859-1"}


@dataclass
class EtlOutputs:
    """Where the job wrote its four outputs, and two of them as tables."""

    cleaned: str
    medal_regions: str
    integrated: str
    featured: str
    featured_rows: DataFrame
    integrated_rows: DataFrame


def run_games_etl(raw_entries: DataFrame, regions: DataFrame, standings: DataFrame, out_dir: str) -> EtlOutputs:
    """Clean, integrate and enrich, writing ``cleaned``, ``medal_regions``, ``integrated`` and
    ``featured`` CSV folders under ``out_dir``."""
    entries = normalise_entries(raw_entries)
    featured = materialize(add_features(clean_entries(entries, fill_age=False).filled, entries), "featured")
    # cleaning leaves the columns that medals are counted by as they are
    integrated = materialize(integrate_medals(featured, regions, standings), "integrated")
    paths = {name: f"{out_dir}/{name}" for name in ("cleaned", "medal_regions", "integrated", "featured")}
    write_csv(featured.select(*entries.columns), paths["cleaned"])
    write_csv(medal_regions(featured, regions), paths["medal_regions"])
    write_csv(integrated, paths["integrated"])
    write_csv(featured, paths["featured"])
    return EtlOutputs(featured_rows=featured, integrated_rows=integrated, **paths)


def write_csv_inputs(tables: dict[str, DataFrame], in_dir: str) -> None:
    """Write the job's input tables as CSV folders under ``in_dir``, missing values as ``NA``."""
    for name, encoding in CSV_INPUTS.items():
        numbers = [f.name for f in tables[name].schema if isinstance(f.dataType, T.DoubleType)]
        write_records(tables[name].withColumns({c: clean_measure(c) for c in numbers}), f"{in_dir}/{name}", encoding=encoding)


def read_csv_inputs(spark: SparkSession, in_dir: str) -> dict[str, DataFrame]:
    """The job's input tables from their CSV files; ``NA`` and empty fields are missing.

    Each file is parsed once into a stored table, since the job scans its entries several times.
    """
    found = {}
    for name, encoding in CSV_INPUTS.items():
        rows = scan_records(spark, f"{in_dir}/{name}", schemas.TABLES[name], encoding=encoding)
        texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
        found[name] = materialize(rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}), name)
    return found
