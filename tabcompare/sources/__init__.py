"""Sources: Parquet tables and CSV exports, as files or as tables of text lines."""
from tabcompare.sources.tables import read_table

__all__ = [
    "read_table",
]
