"""Column expressions shared by the reports: channel spellings, rounding, stages."""

from hirelens.functions.columns import (
    canonical_channel,
    month_text,
    pct,
    ratio_round,
    round_half_away,
    sentence_case,
    stage_order,
    strip_white,
    upper_channel,
)

__all__ = [
    "canonical_channel",
    "month_text",
    "pct",
    "ratio_round",
    "round_half_away",
    "sentence_case",
    "stage_order",
    "strip_white",
    "upper_channel",
]
