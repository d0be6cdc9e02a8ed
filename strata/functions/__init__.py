"""Column expressions used to type and clean raw text.

Every function takes and returns a ``Column`` built from native Spark
expressions, so it runs inside whole-stage code generation with no Python
on the executors.
"""

from strata.functions.cleaning import (
    bucket,
    clean_code,
    clean_text,
    days_between,
    default_if_blank,
    document_type,
    file_stem,
    full_name,
    line_subtotal,
    month_start,
    null_if_in,
    pad_document,
    parse_date,
    parse_two_digit_year_date,
    proper_name,
    round_money,
    split_code,
    to_double,
    to_int,
    utc_date,
)

__all__ = [
    "bucket", "clean_code", "clean_text", "days_between", "default_if_blank",
    "document_type", "file_stem", "full_name", "line_subtotal", "month_start",
    "null_if_in", "pad_document", "parse_date", "parse_two_digit_year_date",
    "proper_name", "round_money", "split_code", "to_double", "to_int", "utc_date",
]
