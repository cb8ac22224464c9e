"""Operators over DataFrames of delimited rows and typed tables."""

from recordframe.operators.ranking import with_text_key_rank
from recordframe.operators.records import (
    cast_measure,
    decode_records,
    drop_lines_containing,
    encode_records,
)
from recordframe.operators.relational import (
    group_avg,
    group_sum,
    project,
    select_equals,
    sort_by_text_key,
)

__all__ = [
    "cast_measure",
    "decode_records",
    "drop_lines_containing",
    "encode_records",
    "group_avg",
    "group_sum",
    "project",
    "select_equals",
    "sort_by_text_key",
    "with_text_key_rank",
]
