"""Reference SQL (DuckDB dialect) for the chain from landed tables to the
fact, written as common table expressions over views named
``rate_responses``, ``position_rows`` and ``instruments``.

The per-query statements append a final SELECT to ``CHAIN_CTES``. They
restate each job's result independently of the DataFrame code and serve as
its test oracle. Dates are computed from epoch counts so that the engine's
time zone does not matter.
"""

import re

# Among versions with the same ingestion time the library keeps the greatest
# (source_file, then for bars the close, then the remaining columns in table
# order); the SQL orders ties the same way so that both pick the same row.
BAR_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "source_file", "close", "open", "high", "low", "number_of_transactions",
    "trading_volume", "vwap"))
POSITION_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "source_file", "desk", "direction", "position_size", "rescued_data"))

_CHAIN_TEMPLATE = """
staged AS (
  SELECT
    DATE '1970-01-01' + CAST(floor(b.t / 86400000) AS INTEGER) AS date,
    CASE WHEN r.ticker LIKE '%:%' THEN split_part(r.ticker, ':', 2) END AS currency_pair,
    CAST(b.o AS DECIMAL(18,6)) AS open,
    CAST(b.c AS DECIMAL(18,6)) AS close,
    CAST(b.h AS DECIMAL(18,6)) AS high,
    CAST(b.l AS DECIMAL(18,6)) AS low,
    CAST(b.n AS INTEGER) AS number_of_transactions,
    CAST(trunc(b.v) AS INTEGER) AS trading_volume,
    CAST(b.vw AS DECIMAL(18,6)) AS vwap,
    r.source_file,
    r.ingestion_time,
    b.t
  FROM rate_responses r, unnest(r.results) AS u(b)
),
cur_bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, currency_pair
                                 ORDER BY ingestion_time DESC NULLS LAST, {BAR_TIES}) AS rn
    FROM staged WHERE date IS NOT NULL AND currency_pair IS NOT NULL)
  WHERE rn = 1
),
cand AS (
  SELECT date, currency_pair, close AS close_rate,
         lag(close) OVER (PARTITION BY currency_pair ORDER BY date) AS prev_close_rate
  FROM cur_bars
),
cand_r AS (
  SELECT *, CAST(close_rate / nullif(prev_close_rate, 0) - 1 AS DECIMAL(18,16)) AS daily_return
  FROM cand
),
rets AS (
  SELECT * FROM cand_r WHERE daily_return IS NOT NULL OR prev_close_rate IS NULL
),
lb AS (
  SELECT t.date, t.currency_pair, s.date AS prev_date, t.daily_return,
         s.daily_return AS previous_daily_return,
         row_number() OVER (PARTITION BY t.date, t.currency_pair ORDER BY s.date DESC) AS rn
  FROM rets t JOIN rets s
    ON s.currency_pair = t.currency_pair AND s.date BETWEEN t.date - 35 AND t.date
),
quant AS (
  SELECT date, currency_pair,
         quantile_cont(CAST(previous_daily_return AS DOUBLE), 0.05) AS p05,
         quantile_cont(CAST(previous_daily_return AS DOUBLE), 0.95) AS p95,
         CAST(count(*) AS INTEGER) AS sample_rows,
         CAST(count(previous_daily_return) AS INTEGER) AS sample_values
  FROM lb WHERE rn <= 30 GROUP BY date, currency_pair
),
cur_pos AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT date, currency_pair, desk, direction, position_size, source_file,
           ingestion_time, rescued_data,
           row_number() OVER (PARTITION BY date, currency_pair
                              ORDER BY ingestion_time DESC NULLS LAST, {POSITION_TIES}) AS rn
    FROM position_rows WHERE date IS NOT NULL AND currency_pair IS NOT NULL)
  WHERE rn = 1
),
fact AS (
  SELECT p.date, p.currency_pair, p.desk, p.position_size, p.direction, q.p05, q.p95,
    CASE WHEN p.direction = 'LONG' THEN p.position_size * abs(q.p05)
         WHEN p.direction = 'SHORT' THEN p.position_size * abs(q.p95)
         ELSE 0 END AS var_95_base_currency,
    CASE WHEN p.direction = 'LONG' THEN p.position_size * abs(q.p05)
              * (CASE WHEN starts_with(p.currency_pair, 'USD') THEN 1.0 ELSE CAST(b.close AS DOUBLE) END)
         WHEN p.direction = 'SHORT' THEN p.position_size * abs(q.p95)
              * (CASE WHEN starts_with(p.currency_pair, 'USD') THEN 1.0 ELSE CAST(b.close AS DOUBLE) END)
         ELSE 0 END AS var_95_usd,
    stddev_samp(CAST(r.daily_return AS DOUBLE)) OVER (
      PARTITION BY p.currency_pair ORDER BY p.date
      ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
    b.close AS current_rate
  FROM cur_pos p
  JOIN quant q ON q.date = p.date AND q.currency_pair = p.currency_pair
  JOIN rets r ON r.date = p.date AND r.currency_pair = p.currency_pair
  JOIN cur_bars b ON b.date = p.date AND b.currency_pair = p.currency_pair
  WHERE p.date >= DATE '2025-01-01'
)
""".replace("{BAR_TIES}", BAR_TIES).replace("{POSITION_TIES}", POSITION_TIES)

_CTE_NAMES = ("staged", "cur_bars", "cand", "cand_r", "rets", "lb", "quant", "cur_pos", "fact")


def chain_ctes(rates: str = "rate_responses", positions: str = "position_rows",
               suffix: str = "") -> str:
    """The chain's CTE list (without ``WITH``) over the given relations; every
    CTE name gets ``suffix`` so that two chains can share one statement."""
    text = _CHAIN_TEMPLATE
    if suffix:
        text = re.sub(r"\b(" + "|".join(_CTE_NAMES) + r")\b", lambda m: m.group(1) + suffix, text)
    text = re.sub(r"\brate_responses\b", rates, text)
    return re.sub(r"\bposition_rows\b", positions, text)


CHAIN_CTES = "WITH " + chain_ctes()

FACT_SELECT = """SELECT date, currency_pair, desk, position_size, direction, p05, p95,
  var_95_base_currency, var_95_usd, volatility_30d, current_rate FROM fact"""
