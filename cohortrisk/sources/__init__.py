"""Sources and sinks: Parquet tables, CSV files and file streams."""

from cohortrisk.sources.csv_files import read_csv, read_csv_inferred, write_csv
from cohortrisk.sources.tables import (
    ROW_KEY,
    SCHEMAS,
    SYMPTOM_REQUESTS_SCHEMA,
    TEST_RECORDS_SCHEMA,
    TYPED_TEST_RECORDS_SCHEMA,
    read_records,
    read_requests,
    read_table,
    read_typed_records,
    requests_table,
    table_path,
)

__all__ = [
    "ROW_KEY",
    "SCHEMAS",
    "SYMPTOM_REQUESTS_SCHEMA",
    "TEST_RECORDS_SCHEMA",
    "TYPED_TEST_RECORDS_SCHEMA",
    "read_csv",
    "read_csv_inferred",
    "read_records",
    "read_requests",
    "read_table",
    "read_typed_records",
    "requests_table",
    "table_path",
    "write_csv",
]
