"""Reusable column expressions."""

from tooltally.functions.columns import count_when, device_label, in_codes, safe_ratio, sentinel_key, sum_when

__all__ = ["count_when", "device_label", "in_codes", "safe_ratio", "sentinel_key", "sum_when"]
