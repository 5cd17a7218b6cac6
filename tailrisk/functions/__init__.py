"""Column expressions shared by the operators. All run inside the JVM."""

from tailrisk.functions.dates import (business_date, epoch_ms_to_date, lookback_start,
                                      to_day, utc_date)
from tailrisk.functions.pairs import is_cross_pair, ticker_to_pair
from tailrisk.functions.risk import change_label, directional_var, stress_term, to_usd

__all__ = [
    "business_date", "epoch_ms_to_date", "lookback_start", "to_day", "utc_date",
    "is_cross_pair", "ticker_to_pair",
    "change_label", "directional_var", "stress_term", "to_usd",
]
