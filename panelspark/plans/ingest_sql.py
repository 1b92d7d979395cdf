"""DuckDB SQL stating what the universe and price-ingest jobs return."""

from __future__ import annotations

from panelspark.plans import defaults as D
from panelspark.plans.market_sql import PRICE_PANEL_CTE

# Universe members: cells trimmed and upper-cased, empties dropped, numbered in file order.
MEMBERS_CTE = r"""
cells AS (
  SELECT universe, line_no, cell_no, upper(regexp_replace(cell, '^\s+|\s+$', '', 'g')) AS "Symbol"
  FROM (SELECT universe, line_no, unnest(string_split(line, ',')) AS cell,
               unnest(range(length(string_split(line, ',')))) AS cell_no
        FROM universe_lines)
),
members AS (
  SELECT universe, row_number() OVER (PARTITION BY universe ORDER BY line_no, cell_no) - 1 AS position, "Symbol"
  FROM cells WHERE "Symbol" <> ''
)"""

READ_UNIVERSE = "WITH " + MEMBERS_CTE + "\nSELECT universe, position, \"Symbol\" FROM members"
CAP_UNIVERSE = READ_UNIVERSE + f"\nWHERE position < {D.UNIVERSE_LIMIT}"
STACK_QUOTES = """
SELECT quote_date AS "Date", symbol AS "Symbol", adj_close AS "Adj_Close", close AS "Close", high AS "High",
       low AS "Low", open AS "Open", volume AS "Volume", batch_id, fetched_at
FROM quotes
WHERE adj_close IS NOT NULL OR close IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL
   OR open IS NOT NULL OR volume IS NOT NULL"""
RESTRICT_TO_UNIVERSE = "WITH " + PRICE_PANEL_CTE + "," + MEMBERS_CTE + f"""
SELECT * FROM panel WHERE "Symbol" IN (SELECT "Symbol" FROM members WHERE universe = '{D.UNIVERSE}')"""
MISSING_PRICE_SYMBOLS = "WITH " + PRICE_PANEL_CTE + "," + MEMBERS_CTE + """
SELECT DISTINCT universe, "Symbol" FROM members WHERE "Symbol" NOT IN (SELECT "Symbol" FROM panel)"""
PRICE_INGEST_JOB = "WITH " + PRICE_PANEL_CTE + "," + MEMBERS_CTE + f"""
SELECT * FROM panel WHERE "Date" >= DATE '{D.HISTORY_START}' AND "Symbol" IN (
  SELECT "Symbol" FROM members WHERE universe = '{D.UNIVERSE}' AND position < {D.UNIVERSE_LIMIT})"""
REPLACE_SYMBOL_PRICES = "WITH " + PRICE_PANEL_CTE + "\nSELECT * FROM panel"

RESTATED_PRICES = """
WITH rows AS (
  SELECT DISTINCT symbol, batch_id, fetched_at, quote_date, open, high, low, close, adj_close, volume FROM quotes
  WHERE coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
),
batches AS (
  SELECT symbol, batch_id, lag(batch_id) OVER (PARTITION BY symbol ORDER BY fetched_at, batch_id) AS earlier
  FROM (SELECT DISTINCT symbol, batch_id, fetched_at FROM quotes)
),
new AS (SELECT b.symbol, b.batch_id, r.* EXCLUDE (symbol, batch_id, fetched_at) FROM batches b JOIN rows r USING (symbol, batch_id) WHERE earlier IS NOT NULL),
old AS (SELECT b.symbol, b.batch_id, r.* EXCLUDE (symbol, batch_id, fetched_at) FROM batches b JOIN rows r ON r.symbol = b.symbol AND r.batch_id = b.earlier),
compared AS (
  SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.batch_id, o.batch_id) AS batch_id, coalesce(n.quote_date, o.quote_date) AS day,
         CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed'
              WHEN (n.open, n.high, n.low, n.close, n.adj_close, n.volume) IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.adj_close, o.volume)
              THEN 'restated' END AS change,
         CASE WHEN change = 'restated' AND o.adj_close <> 0 THEN round(n.adj_close / o.adj_close, 4) END AS factor
  FROM new n FULL JOIN old o ON n.symbol = o.symbol AND n.batch_id = o.batch_id AND n.quote_date = o.quote_date
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, batch_id ORDER BY day)
            - row_number() OVER (PARTITION BY symbol, batch_id, change, factor ORDER BY day) AS run
  FROM compared
)
SELECT symbol AS "Symbol", batch_id, change, min(day) AS first_date, max(day) AS last_date, count(*) AS dates, factor
FROM numbered WHERE change IS NOT NULL GROUP BY symbol, batch_id, change, factor, run"""
