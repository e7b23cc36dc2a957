"""Column expressions used across jobs; all are built-in Spark expressions."""

from admitspark.functions.codes import cast_option, format_code, pad_code, parse_grade
from admitspark.functions.text import (
    DIGEST, WHITESPACE, heading_segment, nullif_empty, phase_label, phase_number, strip_text, text_digest, url_param,
)

__all__ = [
    "cast_option", "format_code", "pad_code", "parse_grade", "DIGEST", "WHITESPACE",
    "heading_segment", "nullif_empty", "phase_label", "phase_number", "strip_text", "text_digest",
    "url_param",
]
