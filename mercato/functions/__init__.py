"""Column expressions used across the jobs; all run inside the JVM."""
from .parse import (
    blank_or_null, decimal_text, iso_date, iso_timestamp, pos_timestamp,
    whole_number,
)
from .text import python_title, strip_all

__all__ = [
    "blank_or_null", "decimal_text",
    "iso_date", "iso_timestamp", "pos_timestamp", "python_title", "strip_all",
    "whole_number",
]
