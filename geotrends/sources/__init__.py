"""Readers and writers: declared-schema scans, GeoJSON lines and table sinks."""

from geotrends.sources.tables import RAW_SCHEMAS, read_raw, scan_csv, table_path
from geotrends.sources.geojson import scan_boundaries, write_features
from geotrends.sources.sinks import job_root, materialize, publish_table, run_folder, work_path, work_root, write_table

__all__ = [
    "RAW_SCHEMAS",
    "job_root",
    "materialize",
    "publish_table",
    "read_raw",
    "run_folder",
    "scan_boundaries",
    "scan_csv",
    "table_path",
    "work_path",
    "work_root",
    "write_features",
    "write_table",
]
