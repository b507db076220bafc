"""Declared schemas, readers for the raw tables and the result sinks."""

from policylens.sources.schemas import (
    DAILY_PRICES,
    INDEX_LEVELS,
    POLICY_RATES,
    SECURITIES,
    VENUES,
)
from policylens.sources.tables import csv_scan, raw_table, read_table
from policylens.sources.sinks import csv_sink, json_sink, materialize

__all__ = [
    "DAILY_PRICES",
    "INDEX_LEVELS",
    "POLICY_RATES",
    "SECURITIES",
    "VENUES",
    "csv_scan",
    "csv_sink",
    "json_sink",
    "materialize",
    "raw_table",
    "read_table",
]
