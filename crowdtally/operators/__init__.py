"""Reusable DataFrame steps shared by the jobs."""

from crowdtally.operators.cleaning import (
    cast_numbers,
    clean_dates,
    explode_tokens,
    filter_state,
    mean_by,
    sort_asc,
    sort_desc,
    whole_unit_columns,
    with_duration_bucket,
    with_series_key,
    with_tokens,
)
from crowdtally.operators.relational import (
    best_with_ties,
    compute_once,
    count_by,
    dense_rank_within,
    distinct_by_key,
    exact_mean,
    global_positions,
    rank_desc_within,
    rank_within,
    share_of_total,
    success_counts,
    sum_by,
    top_k,
    top_k_per_group,
)

__all__ = [
    "cast_numbers", "clean_dates", "filter_state", "mean_by", "sort_asc", "sort_desc",
    "whole_unit_columns", "with_duration_bucket", "with_series_key", "with_tokens", "explode_tokens",
    "best_with_ties", "compute_once", "count_by", "dense_rank_within", "distinct_by_key", "exact_mean",
    "global_positions", "rank_desc_within", "rank_within", "share_of_total", "success_counts", "sum_by", "top_k",
    "top_k_per_group",
]
