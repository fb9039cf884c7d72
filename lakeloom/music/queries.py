"""Music queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.accounts import USERS
from lakeloom.music import jobs, kpis, rankings, streams
from lakeloom.plans.lineage import cached, create_scratch_dir
from lakeloom.sources.csv_files import load_csv, write_csv
