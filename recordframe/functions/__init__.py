"""Column expressions shared by the operators."""

from recordframe.functions.fields import (
    CENSUS_LAYOUT,
    TRIMMED,
    field_at,
    field_equals,
    field_position,
    has_field,
    optional_field,
    required_field,
    split_fields,
    strict_double,
    text_of,
    trimmed_text,
    with_trimmed,
)

__all__ = [
    "CENSUS_LAYOUT",
    "TRIMMED",
    "field_at",
    "field_equals",
    "field_position",
    "has_field",
    "optional_field",
    "required_field",
    "split_fields",
    "strict_double",
    "text_of",
    "trimmed_text",
    "with_trimmed",
]
