"""Sources and sinks: text lines with byte offsets, sequence files, keyed text, Parquet tables."""

from recordframe.sources.kv_text import kv_lines, read_kv_text, write_kv_text
from recordframe.sources.sequence_file import scan_sequence_file, write_sequence_file
from recordframe.sources.tables import read_table, write_table
from recordframe.sources.text_lines import scan_text_lines

__all__ = [
    "kv_lines",
    "read_kv_text",
    "read_table",
    "scan_sequence_file",
    "scan_text_lines",
    "write_kv_text",
    "write_sequence_file",
    "write_table",
]
