"""DuckDB SQL stating what the feature and model-data jobs return, over the
landed tables registered as views under their names. Used to check the jobs."""

from __future__ import annotations

from panelspark.plans import defaults as D
from panelspark.schemas import (
    FEATURES, HORIZONS, NUMERIC_FEATURE_COLUMNS, PAIRS, absolute_column, average_column,
    relative_column, sum_column,
)


def _q(name: str) -> str:
    return f'"{name}"'


# The price panel: latest batch per symbol, all-null days dropped, copies once.
PRICE_PANEL_CTE = """
latest_batch AS (
  SELECT symbol, batch_id FROM (
    SELECT symbol, batch_id,
           row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, batch_id DESC) AS rn
    FROM (SELECT DISTINCT symbol, batch_id, fetched_at FROM quotes)
  ) WHERE rn = 1
),
panel AS (
  SELECT DISTINCT q.quote_date AS "Date", q.symbol AS "Symbol", q.adj_close AS "Adj_Close",
         q.close AS "Close", q.high AS "High", q.low AS "Low", q.open AS "Open", q.volume AS "Volume"
  FROM quotes q JOIN latest_batch l ON q.symbol = l.symbol AND q.batch_id = l.batch_id
  WHERE q.adj_close IS NOT NULL OR q.close IS NOT NULL OR q.high IS NOT NULL
     OR q.low IS NOT NULL OR q.open IS NOT NULL OR q.volume IS NOT NULL
)"""


def _sum_expr(h: int) -> str:
    # Exact decimal sum of the traded values (as their shortest decimal text), as a double.
    return (f'CAST(sum(CAST(CAST("Currency_Volume" AS VARCHAR) AS DECIMAL(38,10))) OVER (PARTITION BY "Symbol" '
            f'ORDER BY "Date" ROWS BETWEEN {h - 1} PRECEDING AND CURRENT ROW) AS DOUBLE) AS {_q(sum_column(h))}')


# Returns, traded value and its trailing sums per panel row.
SUMS_CTE = PRICE_PANEL_CTE + """,
with_prev AS (
  SELECT *, lag("Adj_Close") OVER (PARTITION BY "Symbol" ORDER BY "Date") AS prev_adj,
         "Close" * CAST("Volume" AS DOUBLE) AS "Currency_Volume"
  FROM panel
),
sums AS (
  SELECT "Date", "Symbol", "Currency_Volume",
         CASE WHEN prev_adj IS NOT NULL AND prev_adj <> 0 AND "Adj_Close" / prev_adj > 0
              THEN ln("Adj_Close" / prev_adj) END AS "Log_Return",
         """ + ",\n         ".join(_sum_expr(h) for h in HORIZONS) + """
  FROM with_prev
)"""


def _abs_expr(s: int, l: int) -> str:
    return f'{_q(sum_column(s))} - {_q(sum_column(l))} AS {_q(absolute_column(s, l))}'


def _rel_expr(s: int, l: int) -> str:
    short, long = _q(sum_column(s)), _q(sum_column(l))
    return (f'CASE WHEN {long} = 0 THEN NULL WHEN {short} = {long} THEN {l / s!r} '
            f'ELSE ({short} / {float(s)}) / ({long} / {float(l)}) END AS {_q(relative_column(s, l))}')


# The 42-column feature table before imputation.
FEATURES_CTE = SUMS_CTE + """,
symbol_index AS (
  SELECT "Symbol", rows, CAST(row_number() OVER (ORDER BY rows DESC, "Symbol") - 1 AS DOUBLE) AS "Symbol_idx"
  FROM (SELECT "Symbol", count(*) AS rows FROM panel GROUP BY "Symbol")
),
changes AS (
  SELECT s.*, i."Symbol_idx",
         """ + ",\n         ".join(
    f"{_abs_expr(a, b)}, {_rel_expr(a, b)}" for a, b in PAIRS) + """
  FROM sums s JOIN symbol_index i USING ("Symbol")
),
features AS (
  SELECT "Log_Return", "Date", "Symbol", """ + ", ".join(_q(c) for c in FEATURES) + """ FROM changes
)"""

IMPUTED_CTE = FEATURES_CTE + """,
imputed AS (
  SELECT """ + ", ".join(
    (f'coalesce({_q(c)}, avg({_q(c)}) OVER (PARTITION BY "Symbol")) AS {_q(c)}'
     if c in NUMERIC_FEATURE_COLUMNS else _q(c))
    for c in ["Log_Return", "Date", "Symbol", *FEATURES]) + """
  FROM features
)"""


def _scaled(c: str) -> str:
    lo = f'min({_q(c)}) OVER (PARTITION BY "Date")'
    hi = f'max({_q(c)}) OVER (PARTITION BY "Date")'
    return f'CASE WHEN {hi} > {lo} THEN ({_q(c)} - {lo}) / ({hi} - {lo}) END AS {_q(c)}'


SCALED_CTE = IMPUTED_CTE + """,
scaled AS (
  SELECT "Log_Return", "Date", "Symbol", """ + ", ".join(_scaled(c) for c in FEATURES) + """
  FROM imputed
)"""

MARKET_CTE = IMPUTED_CTE + f""",
market AS (
  SELECT "Log_Return", "Date", "Symbol" FROM imputed WHERE "Date" >= DATE '{D.BACKTEST_START}'
)"""

LOG_RETURNS = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", "Log_Return" FROM sums'
CURRENCY_VOLUME = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", "Currency_Volume" FROM sums'
ROLLING_SUMS = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", ' + ", ".join(
    _q(sum_column(h)) for h in HORIZONS) + " FROM sums"
HORIZON_AVERAGES = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", ' + ", ".join(
    f"{_q(sum_column(h))} / {float(h)} AS {_q(average_column(h))}" for h in HORIZONS) + " FROM sums"
ABSOLUTE_CHANGES = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", ' + ", ".join(
    _abs_expr(s, l) for s, l in PAIRS) + " FROM sums"
RELATIVE_CHANGES = "WITH " + SUMS_CTE + '\nSELECT "Date", "Symbol", ' + ", ".join(
    _rel_expr(s, l) for s, l in PAIRS) + " FROM sums"
INDEX_SYMBOLS = "WITH " + FEATURES_CTE + '\nSELECT "Symbol", rows, "Symbol_idx" FROM symbol_index'
BUILD_FEATURES = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"
IMPUTE_GROUP_MEAN = "WITH " + IMPUTED_CTE + "\nSELECT * FROM imputed"
MINMAX_SCALE = "WITH " + SCALED_CTE + "\nSELECT * FROM scaled"
TIME_SPLIT = "WITH " + SCALED_CTE + f"""
SELECT CASE WHEN "Date" < DATE '{D.TRAIN_END}' THEN 'train'
            WHEN "Date" < DATE '{D.VALIDATION_END}' THEN 'validation' ELSE 'test' END AS split,
       "Date", "Symbol" FROM scaled"""
MARKET_DATA = "WITH " + MARKET_CTE + "\nSELECT * FROM market"
MARKET_DATA_INDEXED = "WITH " + MARKET_CTE + """
SELECT row_number() OVER (ORDER BY "Date", "Symbol") - 1 AS "Index", "Log_Return", "Date", "Symbol" FROM market"""
EXPORT_TRAINING_SPLITS = "WITH " + SCALED_CTE + f"""
SELECT CASE WHEN "Date" < DATE '{D.TRAIN_END}' THEN 'train'
            WHEN "Date" < DATE '{D.VALIDATION_END}' THEN 'validation' ELSE 'test' END AS split, *
FROM scaled"""
PRICE_PANEL = "WITH " + PRICE_PANEL_CTE + "\nSELECT * FROM panel"
FEATURE_PREPARATION_JOB = EXPORT_TRAINING_SPLITS
