"""Column expressions shared by the operators; all are built-in Spark expressions (no UDFs)."""

from clipmart.functions.scalars import (
    counter_cast,
    date_parts,
    description_truncate,
    duration_parse,
    duration_seconds,
    second_text,
    tags_state,
    timestamp_convert,
)
