"""recordframe: delimited-record jobs (projection, selection, grouped means and
totals) as Spark DataFrame plans.

Sources read text lines keyed by byte offset, Hadoop sequence files and
Parquet tables; operators decode comma-delimited rows into named columns,
project, select, aggregate and order by key as text; sinks write unquoted
``key<TAB>value`` text, sequence files and tables.
"""

from recordframe.functions.fields import CENSUS_LAYOUT
from recordframe.operators import (
    cast_measure,
    decode_records,
    drop_lines_containing,
    encode_records,
    group_avg,
    group_sum,
    project,
    select_equals,
    sort_by_text_key,
    with_text_key_rank,
)
from recordframe.plans.jobs import (
    average_job,
    key_selection_job,
    lines_to_records,
    private_average_job,
    projection_job,
    record_projection_job,
    records_to_table,
    selection_job,
    sum_job,
    text_average_job,
    text_selection_job,
)
from recordframe.sources import (
    read_kv_text,
    read_table,
    scan_sequence_file,
    scan_text_lines,
    write_kv_text,
    write_sequence_file,
    write_table,
)

__all__ = [
    "CENSUS_LAYOUT",
    "average_job",
    "cast_measure",
    "decode_records",
    "drop_lines_containing",
    "encode_records",
    "group_avg",
    "group_sum",
    "key_selection_job",
    "lines_to_records",
    "private_average_job",
    "project",
    "projection_job",
    "read_kv_text",
    "read_table",
    "record_projection_job",
    "records_to_table",
    "scan_sequence_file",
    "scan_text_lines",
    "select_equals",
    "selection_job",
    "sort_by_text_key",
    "sum_job",
    "text_average_job",
    "text_selection_job",
    "with_text_key_rank",
    "write_kv_text",
    "write_sequence_file",
    "write_table",
]
