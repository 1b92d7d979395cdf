"""DuckDB SQL stating what the backtest jobs return, over the landed tables."""

from __future__ import annotations

from panelspark.plans import defaults as D
from panelspark.plans.market_sql import MARKET_CTE, SUMS_CTE
from panelspark.schemas import STRATEGIES

N = D.STOCKS_PER_LEG

# Latest score per (model, date, symbol); NaN counts as missing.
SCORES_CTE = """
scores AS (
  SELECT model_id, score_date AS "Date", symbol AS "Symbol",
         CASE WHEN isnan(score) THEN NULL ELSE score END AS "Score"
  FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY model_id, score_date, symbol ORDER BY scored_at DESC) = 1
)"""

ATTACHED_CTE = MARKET_CTE + "," + SCORES_CTE + """,
models AS (SELECT DISTINCT model_id FROM model_scores),
attached AS (
  SELECT m.model_id, k."Date", k."Symbol", k."Log_Return", s."Score"
  FROM market k CROSS JOIN models m
  LEFT JOIN scores s ON s.model_id = m.model_id AND s."Date" = k."Date" AND s."Symbol" = k."Symbol"
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_id, "Date" ORDER BY "Score" DESC NULLS LAST, "Symbol") AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY model_id, "Date") AS cnt
  FROM attached
)"""


def _legs(group: str, source: str) -> str:
    return f"""
legs AS (
  SELECT {group}, avg(CASE WHEN rank <= {N} THEN "Log_Return" END) AS "Longs",
         avg(CASE WHEN rank > cnt - {N} THEN "Log_Return" END) AS "Shorts"
  FROM {source} GROUP BY {group}
)"""


def _curves(part: str) -> str:
    over = f'OVER ({"PARTITION BY " + part if part else ""} ORDER BY "Date" ROWS UNBOUNDED PRECEDING)'
    return f"""
curves AS (
  SELECT {part + ", " if part else ""}"Date",
         CASE WHEN "Longs" IS NOT NULL THEN exp(sum(coalesce("Longs", 0)) {over}) END AS "LongOnly",
         CASE WHEN "Shorts" IS NOT NULL THEN exp(sum(coalesce("Shorts", 0)) {over}) END AS "LongTheShort",
         CASE WHEN "LongShort" IS NOT NULL THEN exp(sum(coalesce("LongShort", 0)) {over}) END AS "LongShort"
  FROM (SELECT *, "Longs" - "Shorts" AS "LongShort" FROM legs)
)"""


def _summary(part: str) -> str:
    cols = ", ".join(
        f'arg_max_null("{s}", "Date") AS f_{s}, stddev_samp("{s}") AS v_{s}' for s in STRATEGIES)
    return f"""
summary AS (SELECT {part + ", " if part else ""}{cols} FROM curves {"GROUP BY " + part if part else ""})"""


def _metrics_rows(part: str) -> str:
    key = part + ", " if part else ""
    sharpe = ", ".join(f'CASE WHEN v_{s} <> 0 THEN (f_{s} - 1) / v_{s} END AS "{s}"' for s in STRATEGIES)
    return f"""
SELECT {key}'Final-Equity' AS "Metrics", {", ".join(f'f_{s} AS "{s}"' for s in STRATEGIES)} FROM summary
UNION ALL SELECT {key}'Volatility', {", ".join(f'v_{s}' for s in STRATEGIES)} FROM summary
UNION ALL SELECT {key}'Sharpe', {sharpe} FROM summary"""


MODEL_CURVES_CTE = ATTACHED_CTE + "," + _legs('model_id, "Date"', "ranked") + "," + _curves("model_id")

ATTACH_SCORES = "WITH " + ATTACHED_CTE + "\nSELECT * FROM attached"
TOP_N = "WITH " + ATTACHED_CTE + f'\nSELECT model_id, "Date", "Symbol", "Score", rank FROM ranked WHERE rank <= {N}'
BOTTOM_N = "WITH " + ATTACHED_CTE + f'\nSELECT model_id, "Date", "Symbol", "Score", rank FROM ranked WHERE rank > cnt - {N}'
LEG_RETURNS = "WITH " + ATTACHED_CTE + "," + _legs('model_id, "Date"', "ranked") + \
    '\nSELECT model_id, "Date", "Longs", "Shorts", "Longs" - "Shorts" AS "LongShort" FROM legs'
EQUITY_CURVES = "WITH " + MODEL_CURVES_CTE + "\nSELECT * FROM curves"
METRICS_TABLE = "WITH " + MODEL_CURVES_CTE + "," + _summary("model_id") + _metrics_rows("model_id")
BACKTEST_JOB = METRICS_TABLE
FINAL_EQUITY = "WITH " + MODEL_CURVES_CTE + "," + _summary("model_id") + "\nSELECT model_id, " + ", ".join(
    f'f_{s} AS "{s}"' for s in STRATEGIES) + " FROM summary"
EQUITY_VOLATILITY = "WITH " + MODEL_CURVES_CTE + "," + _summary("model_id") + "\nSELECT model_id, " + ", ".join(
    f'v_{s} AS "{s}"' for s in STRATEGIES) + " FROM summary"
EQUITY_SHARPE = "WITH " + MODEL_CURVES_CTE + "," + _summary("model_id") + "\nSELECT model_id, " + ", ".join(
    f'CASE WHEN v_{s} <> 0 THEN (f_{s} - 1) / v_{s} END AS "{s}"' for s in STRATEGIES) + " FROM summary"

SCORE_COVERAGE = "WITH " + MARKET_CTE + "," + SCORES_CTE + """,
models AS (SELECT DISTINCT model_id FROM model_scores),
days AS (SELECT "Date", count(*) AS market_rows FROM market GROUP BY "Date")
SELECT m.model_id, d."Date", d.market_rows,
       (SELECT count(s."Score") FROM scores s JOIN market k USING ("Date", "Symbol")
         WHERE s.model_id = m.model_id AND s."Date" = d."Date") AS scored_rows,
       (SELECT count(*) FROM scores s WHERE s.model_id = m.model_id AND s."Date" = d."Date"
         AND NOT EXISTS (SELECT 1 FROM market k WHERE k."Date" = s."Date" AND k."Symbol" = s."Symbol")) AS unmatched_scores
FROM days d CROSS JOIN models m"""

ATTACH_SCORES_BY_POSITION = "WITH " + MARKET_CTE + "," + SCORES_CTE + """,
models AS (SELECT DISTINCT model_id FROM model_scores),
indexed AS (SELECT row_number() OVER (ORDER BY "Date", "Symbol") - 1 AS "Index", * FROM market),
listed AS (SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY "Date", "Symbol") - 1 AS "Index", "Score"
           FROM scores),
left_side AS (SELECT m.model_id, i.* FROM indexed i CROSS JOIN models m)
SELECT coalesce(l.model_id, s.model_id) AS model_id, coalesce(l."Index", s."Index") AS "Index",
       l."Log_Return", l."Date", l."Symbol", s."Score"
FROM left_side l FULL OUTER JOIN listed s ON l.model_id = s.model_id AND l."Index" = s."Index" """

# Seeded random picks: rank by md5('seed|run|date|symbol'), ties by symbol.
RANDOM_CTE = MARKET_CTE + f""",
runs AS (SELECT CAST(r AS INTEGER) AS "Simulation" FROM range(1, {D.RANDOM_RUNS + 1}) t(r)),
ranked AS (
  SELECT r."Simulation", k."Date", k."Symbol", k."Log_Return",
         row_number() OVER (PARTITION BY r."Simulation", k."Date"
           ORDER BY md5('{D.RANDOM_SEED}|' || r."Simulation" || '|' || strftime(k."Date", '%Y-%m-%d') || '|' || k."Symbol"), k."Symbol") AS rank,
         count(*) OVER (PARTITION BY r."Simulation", k."Date") AS cnt
  FROM market k CROSS JOIN runs r
)"""
RANDOM_CURVES_CTE = RANDOM_CTE + "," + _legs('"Simulation", "Date"', "ranked") + "," + _curves('"Simulation"')
RANDOM_RANKING = "WITH " + RANDOM_CTE + '\nSELECT "Simulation", "Date", "Symbol", rank FROM ranked'
RANDOM_EQUITY_CURVES = "WITH " + RANDOM_CURVES_CTE + "\nSELECT * FROM curves"
PER_RUN_METRICS = "WITH " + RANDOM_CURVES_CTE + "," + _summary('"Simulation"') + _metrics_rows('"Simulation"')
RANDOM_BASELINE_JOB = "WITH per_run AS (" + PER_RUN_METRICS + ")\nSELECT \"Metrics\", " + \
    ", ".join(f'avg("{s}") AS "{s}"' for s in STRATEGIES) + ' FROM per_run GROUP BY "Metrics"'

VOLUME_MOMENTUM_BACKTEST = "WITH " + SUMS_CTE + f""",
ranked AS (
  SELECT "Date", "Symbol", "Log_Return",
         row_number() OVER (PARTITION BY "Date" ORDER BY "Currency_Volume_5" DESC NULLS LAST, "Symbol") AS rank,
         count(*) OVER (PARTITION BY "Date") AS cnt
  FROM sums WHERE "Date" >= DATE '{D.BACKTEST_START}'
),""" + _legs('"Date"', "ranked") + "," + _curves("") + "\nSELECT * FROM curves"

MODEL_VS_RANDOM = "WITH model_metrics AS (" + METRICS_TABLE + "),\nrandom_metrics AS (" + RANDOM_BASELINE_JOB + ")\n" + \
    "\nUNION ALL\n".join(
        f"SELECT m.model_id, m.\"Metrics\", '{s}' AS strategy, m.\"{s}\" AS model, r.\"{s}\" AS random, "
        f"m.\"{s}\" - r.\"{s}\" AS excess FROM model_metrics m LEFT JOIN random_metrics r USING (\"Metrics\")"
        for s in STRATEGIES)

MODEL_LEADERBOARD = "WITH model_metrics AS (" + METRICS_TABLE + "),\nrandom_metrics AS (" + RANDOM_BASELINE_JOB + """),
board AS (
  SELECT m.model_id,
         max(CASE WHEN m."Metrics" = 'Sharpe' THEN m."LongShort" END) AS sharpe,
         max(CASE WHEN m."Metrics" = 'Final-Equity' THEN m."LongShort" END) AS final_equity,
         (SELECT "LongShort" FROM random_metrics WHERE "Metrics" = 'Sharpe') AS random_sharpe
  FROM model_metrics m GROUP BY m.model_id
)
SELECT model_id, row_number() OVER (ORDER BY sharpe DESC NULLS LAST, model_id) AS rank, sharpe, final_equity,
       random_sharpe, sharpe - random_sharpe AS excess_sharpe
FROM board"""
