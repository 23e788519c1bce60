"""Column expressions shared by the operators: parsing, ratios and calendar fields."""

from skiplens.functions.parsing import parse_decimal, parse_flag, parse_timestamp, parse_whole_number
from skiplens.functions.rates import risk_band, round_half_even, safe_ratio

__all__ = [
    "parse_decimal", "parse_flag", "parse_timestamp", "parse_whole_number",
    "risk_band", "round_half_even", "safe_ratio",
]
