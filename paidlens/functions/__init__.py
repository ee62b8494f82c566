"""Reusable column expressions (periods, codes, features, keyed hashing)."""

from paidlens.functions.features import clamp_at_zero, guarded_ratio, log_target
from paidlens.functions.keyed_hash import keyed_unit
from paidlens.functions.periods import (
    claim_month,
    claim_year,
    clean_code,
    month_label,
    month_ordinal,
    month_start_epoch_days,
    utc_day_start,
    valid_calendar_month,
)

__all__ = [
    "clamp_at_zero",
    "guarded_ratio",
    "log_target",
    "keyed_unit",
    "claim_month",
    "claim_year",
    "clean_code",
    "month_label",
    "month_ordinal",
    "month_start_epoch_days",
    "utc_day_start",
    "valid_calendar_month",
]
