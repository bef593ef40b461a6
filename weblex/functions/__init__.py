"""Column expressions shared by all jobs; every one stays inside the JVM."""

from weblex.functions.javastr import (
    CONTROL_CHARS,
    is_dotted_quad,
    java_split,
    strip_controls,
)
from weblex.functions.logfields import (
    MONTHS,
    date_parts_count,
    field,
    field_count,
    has_two_pieces,
    hour_in,
    hour_of_day,
    image_category,
    log_fields,
    local_date,
    month_in,
    month_of_year,
    part,
    part_count,
    raw_field,
    raw_part,
    request_instant,
    request_target,
    response_bytes_text,
    status_field,
    status_token,
    third_date_part,
    word_pieces,
)
from weblex.functions.tokens import TOKEN_PATTERN, tokens

__all__ = [
    "CONTROL_CHARS",
    "MONTHS",
    "date_parts_count",
    "field",
    "field_count",
    "TOKEN_PATTERN",
    "has_two_pieces",
    "hour_in",
    "hour_of_day",
    "image_category",
    "is_dotted_quad",
    "java_split",
    "local_date",
    "log_fields",
    "month_in",
    "month_of_year",
    "part",
    "part_count",
    "raw_field",
    "raw_part",
    "request_instant",
    "request_target",
    "response_bytes_text",
    "status_field",
    "status_token",
    "strip_controls",
    "third_date_part",
    "tokens",
    "word_pieces",
]
