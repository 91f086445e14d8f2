"""Input tables and output sinks."""

from turnscope.sources.sinks import read_csv_export, write_csv, write_json_record, write_parquet
from turnscope.sources.tables import (
    AIRPORTS,
    BAGS,
    BOOKINGS,
    FLIGHTS,
    REMARKS,
    ExportFormat,
    FlightInputs,
    load_csv_inputs,
    load_inputs,
    read_airports_csv,
    read_csv_table,
    read_optional,
    read_table,
)

__all__ = [
    "AIRPORTS",
    "BAGS",
    "BOOKINGS",
    "FLIGHTS",
    "REMARKS",
    "ExportFormat",
    "FlightInputs",
    "load_csv_inputs",
    "load_inputs",
    "read_airports_csv",
    "read_csv_export",
    "read_csv_table",
    "read_optional",
    "read_table",
    "write_csv",
    "write_json_record",
    "write_parquet",
]
