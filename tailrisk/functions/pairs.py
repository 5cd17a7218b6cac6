"""Currency-pair texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ticker_to_pair(ticker: Column | str) -> Column:
    """The pair in a vendor ticker: the text after the first ':' and before
    any second ':', kept as is. Null when the ticker is null or has no ':'
    (``C:EURUSD`` gives ``EURUSD``)."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.get(F.split(t, ":"), 1)


def is_cross_pair(pair: Column | str) -> Column:
    """A pair that neither starts nor ends with USD, compared as stored."""
    p = F.col(pair) if isinstance(pair, str) else pair
    return ~p.startswith("USD") & ~p.endswith("USD")
