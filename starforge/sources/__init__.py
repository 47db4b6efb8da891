"""Readers for Parquet tables, JSON and CSV files."""

from starforge.sources.tables import read_table
from starforge.sources.files import (
    scan_csv_dir,
    scan_event_csv,
    scan_log_files,
    scan_log_period,
    scan_song_files,
    scan_csv_inferred,
    scan_csv_strings,
    scan_json_glob,
    scan_json_tree,
    scan_parquet,
    stage_json_auto,
    stage_json_paths,
    stage_period,
)

__all__ = [
    "read_table",
    "scan_csv_dir",
    "scan_event_csv",
    "scan_log_files",
    "scan_log_period",
    "scan_song_files",
    "scan_csv_inferred",
    "scan_csv_strings",
    "scan_json_glob",
    "scan_json_tree",
    "scan_parquet",
    "stage_json_auto",
    "stage_json_paths",
    "stage_period",
]
