"""DuckDB SQL stating what the signal, ledger and request-intake jobs return."""

from __future__ import annotations

# One row per tick_id (earliest arrival), with its body checked and read.
TICKS_CTE = r"""
ticks AS (
  SELECT tick_id, min(received_at) AS received_at, arg_min(symbol, received_at) AS symbol,
         arg_min(event_ts, received_at) AS event_ts, arg_min(body, received_at) AS body
  FROM trade_ticks GROUP BY tick_id
),
valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS valid_body FROM ticks
),
checked AS (
  SELECT *, coalesce(json_type(valid_body) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_body) = 'OBJECT' THEN valid_body END AS obj
  FROM valid
),
typed AS (
  SELECT *,
    json_type(obj, '$.stock_price') AS price_type,
    json_extract_string(obj, '$.stock_price') AS price_text,
    json_type(obj, '$.qty') AS qty_type,
    json_extract_string(obj, '$.qty') AS qty_text
  FROM checked
),
valued AS (
  SELECT *,
    CASE WHEN price_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (price_type = 'VARCHAR' AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(price_text AS DOUBLE) END AS price,
    CASE WHEN (qty_type IN ('UBIGINT', 'BIGINT') OR (qty_type = 'VARCHAR' AND regexp_full_match(qty_text, '[0-9]+')))
         THEN TRY_CAST(qty_text AS BIGINT) END AS qty
  FROM typed
),
judged AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'unparsable'
         WHEN price IS NULL OR price < 0 OR price > 100 THEN 'bad_price'
         WHEN qty IS NULL OR qty < 1 THEN 'bad_qty' END AS reason
  FROM valued
),
transactions AS (
  SELECT tick_id AS "Id", CASE WHEN price <= 50 THEN 'buy' ELSE 'sell' END AS "Type",
         CAST(price_text AS DECIMAL(18,4)) AS "Price", qty AS "Quantity", event_ts AS "Timestamp", symbol AS "Symbol"
  FROM judged WHERE reason IS NULL
)"""

THRESHOLD_SIGNAL = "WITH " + TICKS_CTE + """
SELECT tick_id, price AS stock_price, CASE WHEN price <= 50 THEN 'buy' ELSE 'sell' END AS signal
FROM judged WHERE is_object AND price IS NOT NULL AND price BETWEEN 0 AND 100"""
TO_TRANSACTIONS = "WITH " + TICKS_CTE + "\nSELECT * FROM transactions"
QUARANTINE_BAD_TICKS = "WITH " + TICKS_CTE + "\nSELECT tick_id, received_at, reason FROM judged WHERE reason IS NOT NULL"
UPSERT_TRANSACTIONS = "WITH " + TICKS_CTE + """,
items AS (
  SELECT id AS "Id", type AS "Type", TRY_CAST(price AS DECIMAL(18,4)) AS "Price", TRY_CAST(quantity AS BIGINT) AS "Quantity",
         TRY_CAST(timestamp AS TIMESTAMPTZ) AS "Timestamp", symbol AS "Symbol"
  FROM ledger
)
SELECT * FROM items WHERE "Id" NOT IN (SELECT "Id" FROM transactions)
UNION ALL SELECT * FROM transactions"""
TRADE_LEDGER_STREAM = UPSERT_TRANSACTIONS

TRAINING_REQUEST_INTAKE = r"""
WITH requests AS (
  SELECT * FROM training_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) = 1
),
named AS (
  SELECT *, split_part(string_split(image, '/')[-1], ':', 1) AS algorithm FROM requests
)
SELECT request_id, user_id, algorithm,
       user_id || '-' || universe || '-' || algorithm || '-' ||
         CAST(row_number() OVER (PARTITION BY user_id, universe, algorithm ORDER BY submitted_at, request_id) - 1 AS VARCHAR) AS model_id,
       coalesce(regexp_full_match(train_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(train_period, '%Y-%m-%d') IS NOT NULL
         AND regexp_full_match(validation_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(validation_period, '%Y-%m-%d') IS NOT NULL
         AND train_period <= validation_period
         AND universe IN (SELECT DISTINCT universe FROM universe_lines)
         AND backtest_config IS NOT NULL AND backtest_config.number_of_stocks >= 1, false) AS accepted
FROM named"""


REALISED_LOT_PROFIT = "WITH merged AS (" + UPSERT_TRANSACTIONS + """),
placed AS (
  SELECT *, sum("Quantity") OVER (PARTITION BY "Symbol", "Type" ORDER BY "Timestamp", "Id") AS upto FROM merged
  WHERE "Symbol" IS NOT NULL AND "Quantity" > 0
)
SELECT b."Symbol", b."Id" AS buy_id, s."Id" AS sell_id,
       CAST(least(b.upto, s.upto) - greatest(b.upto - b."Quantity", s.upto - s."Quantity") AS BIGINT) AS quantity,
       CAST((least(b.upto, s.upto) - greatest(b.upto - b."Quantity", s.upto - s."Quantity")) * (s."Price" - b."Price") AS DECIMAL(38,4)) AS profit,
       greatest(b."Timestamp", s."Timestamp") AS closed_at
FROM placed b JOIN placed s ON b."Symbol" = s."Symbol" AND b."Type" = 'buy' AND s."Type" = 'sell'
  AND b.upto > s.upto - s."Quantity" AND s.upto > b.upto - b."Quantity" """

LEDGER_AUDIT = "WITH " + TICKS_CTE + """,
items AS (
  SELECT id AS "Id", type AS "Type", TRY_CAST(price AS DECIMAL(18,4)) AS "Price", TRY_CAST(quantity AS BIGINT) AS "Quantity",
         TRY_CAST(timestamp AS TIMESTAMPTZ) AS "Timestamp", symbol AS "Symbol"
  FROM ledger
),
found AS (
  SELECT CAST(timezone('UTC', t."Timestamp") AS DATE) AS day,
         CASE WHEN i."Id" IS NULL THEN 'missing'
              WHEN (t."Type", t."Price", t."Quantity", t."Timestamp", t."Symbol") IS NOT DISTINCT FROM
                   (i."Type", i."Price", i."Quantity", i."Timestamp", i."Symbol") THEN 'matching' ELSE 'different' END AS finding
  FROM transactions t LEFT JOIN items i USING ("Id")
  UNION ALL
  SELECT CAST(timezone('UTC', "Timestamp") AS DATE), 'unfounded' FROM items
  WHERE "Id" NOT IN (SELECT "Id" FROM transactions) AND "Timestamp" >= (SELECT min(event_ts) FROM trade_ticks)
)
SELECT day, count_if(finding <> 'unfounded') AS due, count_if(finding = 'matching') AS matching, count_if(finding = 'different') AS different,
       count_if(finding = 'missing') AS missing, count_if(finding = 'unfounded') AS unfounded
FROM found GROUP BY day"""

# The messages that arrived within 24 hours, read like all others.
HOURLY_ACTIVITY = "WITH in_time AS (SELECT * FROM trade_ticks WHERE received_at <= event_ts + INTERVAL 24 HOUR),\n" + TICKS_CTE.replace(
    "FROM trade_ticks", "FROM in_time") + """,
priced AS (SELECT tick_id, CASE WHEN is_object AND price BETWEEN 0 AND 100 THEN price END AS price FROM judged),
hours AS (
  SELECT symbol, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, count(DISTINCT tick_id) FILTER (received_at <= event_ts + INTERVAL 24 HOUR) AS ticks,
         count_if(received_at > event_ts + INTERVAL 24 HOUR) AS late_rows
  FROM trade_ticks GROUP BY ALL
),
ranges AS (
  SELECT t.symbol, time_bucket(INTERVAL 1 HOUR, t.event_ts) AS window_start, min(price) AS low, max(price) AS high,
         arg_max(price, (t.event_ts, tick_id)) FILTER (price IS NOT NULL) AS last_price
  FROM in_time t JOIN priced USING (tick_id) GROUP BY ALL
)
SELECT h.symbol, h.window_start, ticks, low, high, last_price, late_rows
FROM hours h LEFT JOIN ranges r ON h.symbol IS NOT DISTINCT FROM r.symbol AND h.window_start = r.window_start"""
