"""Reading raw tables and writing tables, CSV exports and evaluation artifacts."""

from readmit.sources.files import (
    read_confusion_matrix,
    read_csv,
    read_metrics,
    write_confusion_matrix,
    write_csv,
    write_metrics,
)
from readmit.sources.tables import (
    RawTables,
    SchemaMismatchError,
    publish_table,
    read_published,
    read_raw,
    read_table,
    replace_table,
    table_path,
)

__all__ = [
    "RawTables", "SchemaMismatchError", "publish_table", "read_confusion_matrix",
    "read_csv", "read_metrics", "read_published", "read_raw", "read_table",
    "table_path", "write_confusion_matrix", "write_csv", "write_metrics",
]
