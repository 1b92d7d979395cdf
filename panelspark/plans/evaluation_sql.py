"""DuckDB SQL stating what the evaluation jobs return, over the landed tables."""

from __future__ import annotations

from panelspark.plans import defaults as D
from panelspark.plans.backtest_sql import ATTACHED_CTE, N, _curves, _legs
from panelspark.plans.market_sql import SUMS_CTE

# Each market row looks through all scores of its model and symbol for the latest that was known.
POINT_IN_TIME_BACKTEST = "WITH " + SUMS_CTE + f""",
dates AS (SELECT "Date", lag("Date") OVER (ORDER BY "Date") AS taken FROM (SELECT DISTINCT "Date" FROM panel)),
models AS (SELECT DISTINCT model_id FROM model_scores),
attached AS (
  SELECT m.model_id, r."Date", r."Symbol", r."Log_Return",
         (SELECT CASE WHEN isnan(s.score) THEN NULL ELSE s.score END FROM model_scores s
           WHERE s.model_id = m.model_id AND s.symbol = r."Symbol" AND s.score_date < r."Date"
             AND s.scored_at < CAST(d.taken + 1 AS TIMESTAMP)
           ORDER BY s.score_date DESC, s.scored_at DESC LIMIT 1) AS "Score"
  FROM sums r JOIN dates d USING ("Date") CROSS JOIN models m WHERE r."Date" >= DATE '{D.BACKTEST_START}'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, "Date" ORDER BY "Score" DESC NULLS LAST, "Symbol") AS rank,
         count(*) OVER (PARTITION BY model_id, "Date") AS cnt
  FROM attached
),""" + _legs('model_id, "Date"', "ranked") + "," + _curves("model_id") + """,
counts AS (SELECT model_id, "Date", count("Score") AS scored_rows FROM attached GROUP BY ALL)
SELECT model_id, "Date", scored_rows, "LongOnly", "LongTheShort", "LongShort" FROM counts JOIN curves USING (model_id, "Date")"""

SCORE_RANK_CORRELATION = "WITH " + ATTACHED_CTE + """,
places AS (
  SELECT model_id, "Date",
         rank() OVER (PARTITION BY model_id, "Date" ORDER BY "Score") + (count(*) OVER (PARTITION BY model_id, "Date", "Score") - 1) / 2 AS x,
         rank() OVER (PARTITION BY model_id, "Date" ORDER BY "Log_Return")
           + (count(*) OVER (PARTITION BY model_id, "Date", "Log_Return") - 1) / 2 AS y
  FROM attached WHERE "Score" IS NOT NULL AND "Log_Return" IS NOT NULL
)
SELECT model_id, "Date", count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM places GROUP BY model_id, "Date" """

HOLDING_SPELLS = "WITH " + ATTACHED_CTE + f""",
held AS (
  SELECT model_id, 'long' AS leg, "Symbol", "Date", "Log_Return" FROM ranked WHERE rank <= {N}
  UNION ALL SELECT model_id, 'short', "Symbol", "Date", "Log_Return" FROM ranked WHERE rank > cnt - {N}
),
dates AS (SELECT "Date", row_number() OVER (ORDER BY "Date") AS number FROM (SELECT DISTINCT "Date" FROM market)),
runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY model_id, leg, "Symbol" ORDER BY number) AS run FROM held JOIN dates USING ("Date")
)
SELECT model_id, leg, "Symbol", min("Date") AS first_date, max("Date") AS last_date, count(*) AS dates, sum("Log_Return") AS log_return
FROM runs GROUP BY model_id, leg, "Symbol", run"""
