"""Column expressions for parsing landed text, tokenizing lines and rendering output text."""

from crowdtally.functions.parsing import (
    cents,
    decimal_number,
    duration_bucket,
    finite_double,
    is_successful,
    landed_date,
    real_episode,
    series_key,
    successful_flag,
    whole_number,
    whole_units,
)
from crowdtally.functions.text import source_kind, space_tokens, tuple_line

__all__ = [
    "cents", "decimal_number", "duration_bucket", "finite_double", "is_successful", "landed_date",
    "real_episode", "series_key", "successful_flag", "whole_number", "whole_units", "source_kind", "space_tokens",
    "tuple_line",
]
