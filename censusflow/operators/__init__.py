"""Reusable DataFrame operators the reports are built from."""

from censusflow.operators.cities import city_spellings, merge_city_spellings
from censusflow.operators.aggregates import count_at_least, group_totals, pivot_by_label
from censusflow.operators.growth import growth_ratios, growth_totals, series_baseline, within_period
from censusflow.operators.joins import broadcast_if_small
from censusflow.operators.ranking import extremes, sorted_small, top_k_per_group
from censusflow.operators.snapshot import latest_snapshot, latest_year_totals

__all__ = [
    "city_spellings",
    "merge_city_spellings",
    "broadcast_if_small",
    "count_at_least",
    "extremes",
    "group_totals",
    "growth_ratios",
    "growth_totals",
    "latest_snapshot",
    "latest_year_totals",
    "pivot_by_label",
    "series_baseline",
    "sorted_small",
    "top_k_per_group",
    "within_period",
]
