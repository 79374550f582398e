"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

The SQL runs over the raw feeds registered as views under their own names and
fixes ``as_of`` at the default refresh time, 2026-05-20 06:00 UTC.  Tests run
it next to the Spark job and compare the rows.
"""

from __future__ import annotations

import datetime as dt
import importlib.resources as res


def _read(name: str) -> str:
    return res.files("freshprice.plans").joinpath(name).read_text()


FRESHNESS_LEDGER_SQL = _read("freshness_ledger.sql")

# Tier pricing over any relation ``src`` with item, price, stock and an hours column ``h``.
_TIER_COLUMNS = """
    CASE WHEN h < 24 THEN 0.95 WHEN h < 48 THEN 0.75 WHEN h < 72 THEN 0.55 ELSE 0.20 END::DECIMAL(3,2) AS risk
"""

MARKDOWN_REFRESH_SQL = f"""
WITH ledger AS ({FRESHNESS_LEDGER_SQL}),
r AS (SELECT *, shelf_life_hours AS h, {_TIER_COLUMNS} FROM ledger WHERE shelf_life_hours < 96),
d AS (SELECT *, CASE WHEN risk >= 0.90 THEN 0.40 WHEN risk >= 0.70 THEN 0.30
                     WHEN risk >= 0.50 THEN 0.20 ELSE 0.05 END::DECIMAL(3,2) AS disc FROM r)
SELECT item_id, store_id, uom, current_price, stock, shelf_life_hours AS hours_to_close, sales_velocity_7d,
       risk::DOUBLE AS expiry_risk, disc::DOUBLE AS discount_pct,
       round(current_price * (1 - disc), 2)::DECIMAL(15,2) AS recommended_price,
       round(least(0.60 + 0.39 * risk, 0.99), 2)::DOUBLE AS confidence,
       disc > 0.5 AS manager_required, disc >= 0.05 AS recommended,
       TIMESTAMPTZ '2026-05-20 06:00:00+00' AS _gold_ts, DATE '2026-05-20' AS recommendation_date
FROM d
"""

AS_OF = "TIMESTAMPTZ '2026-05-20 06:00:00+00'"

_OP_RANK = "CASE WHEN _cdc_op IS NULL THEN 4 WHEN _cdc_op = 'D' THEN 0 WHEN _cdc_op = 'I' THEN 1 WHEN _cdc_op = 'U' THEN 2 ELSE 3 END"

_STRICT_VFDAT = "CASE WHEN regexp_full_match(VFDAT, '[0-9]{8}') THEN try_strptime(VFDAT, '%Y%m%d')::DATE END"


def _strict_compact(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d')::DATE END"


def _strict_iso(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END")


def _current_stock(limit: str) -> str:
    return f"""
SELECT MANDT, MATNR, WERKS, LGORT, LABST, MEINH, _cdc_op, _cdc_ts AS last_change_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY MANDT, MATNR, WERKS, LGORT
        ORDER BY _cdc_ts DESC, _ingest_ts DESC NULLS LAST, LABST DESC NULLS LAST, MEINH DESC NULLS LAST,
                 {_OP_RANK} DESC) AS rn
    FROM stock_changes WHERE _cdc_ts IS NOT NULL {limit})
WHERE rn = 1 AND _cdc_op IS NOT NULL AND _cdc_op <> 'D'
"""


def _current_expiry(limit: str) -> str:
    return f"""
SELECT MANDT, LGNUM, LGTYP, LGPLA, MATNR, WERKS, VFDAT, {_STRICT_VFDAT} AS expiry_date, ANZME, MEINH,
       _cdc_op, _cdc_ts AS last_change_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY MANDT, LGNUM, LGTYP, LGPLA, MATNR, WERKS
        ORDER BY _cdc_ts DESC, _ingest_ts DESC NULLS LAST, VFDAT DESC NULLS LAST, ANZME DESC NULLS LAST,
                 {_OP_RANK} DESC) AS rn
    FROM expiry_changes WHERE _cdc_ts IS NOT NULL {limit})
WHERE rn = 1 AND _cdc_op IS NOT NULL AND _cdc_op <> 'D'
"""


CURRENT_STOCK_STATE_SQL = _current_stock(f"AND _cdc_ts <= {AS_OF}")
CURRENT_EXPIRY_STATE_SQL = _current_expiry(f"AND _cdc_ts <= {AS_OF}")
CURRENT_STOCK_ALL_SQL = _current_stock("")
CURRENT_EXPIRY_ALL_SQL = _current_expiry("")

EXPIRED_ON_SHELF_SQL = f"""
WITH e AS (
    SELECT MATNR AS item_id, WERKS AS store_id, min(d) AS earliest_expiry FROM (
        SELECT MATNR, WERKS, {_STRICT_VFDAT} AS d FROM expiry_changes
        WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D') WHERE d IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT MATNR AS item_id, WERKS AS store_id, MEINH AS uom, sum(LABST) AS stock FROM stock_changes
    WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D' GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT item_id, store_id, uom, earliest_expiry,
           date_sub('hour', TIMESTAMP '2026-05-20 06:00:00', (earliest_expiry + 1)::TIMESTAMP)::BIGINT AS shelf_life_hours,
           stock::DECIMAL(23,3) AS stock
    FROM e JOIN s USING (item_id, store_id))
WHERE stock > 0 AND shelf_life_hours <= 0
"""

MARKDOWN_EXPOSURE_SQL = f"""
WITH recs AS ({MARKDOWN_REFRESH_SQL})
SELECT store_id, count(*) AS recommendations, count(DISTINCT item_id) AS items,
       sum(stock)::DOUBLE AS units, sum((current_price - recommended_price) * stock)::DOUBLE AS markdown_value,
       avg(discount_pct) AS mean_discount
FROM recs WHERE recommended GROUP BY store_id
"""

PRICE_FALLBACK_REPORT_SQL = f"""
WITH ledger AS ({FRESHNESS_LEDGER_SQL}),
base AS (SELECT *, {_strict_iso('_batch_date')} AS bd FROM price_conditions WHERE KSCHL = 'PR00'),
latest AS (
    SELECT MATNR AS item_id, WERKS AS store_id, KBETR, bd FROM (
        SELECT *, row_number() OVER (PARTITION BY MATNR, WERKS ORDER BY bd DESC NULLS LAST,
               KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST,
               KBETR DESC NULLS LAST) AS rn FROM base) WHERE rn = 1),
rec AS (SELECT DISTINCT MATNR AS item_id, WERKS AS store_id FROM base WHERE bd >= DATE '2026-05-13'),
x AS (
    SELECT l.*, CASE WHEN p.item_id IS NULL THEN 'no_price' WHEN p.KBETR IS NULL THEN 'null_price'
                     WHEN r.item_id IS NULL THEN 'stale_price' END AS reason, p.bd AS last_batch_date
    FROM ledger l LEFT JOIN latest p USING (item_id, store_id) LEFT JOIN rec r USING (item_id, store_id))
SELECT item_id, store_id, uom, reason, current_price, price_history_7d, last_batch_date FROM x WHERE reason IS NOT NULL
"""

UNIT_CONFLICTS_SQL = """
WITH u AS (
    SELECT MATNR, WERKS, MEINH, count(*) AS n, sum(LABST) AS s FROM stock_changes
    WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D' GROUP BY 1, 2, 3)
SELECT MATNR AS item_id, WERKS AS store_id, list(MEINH ORDER BY MEINH ASC NULLS FIRST) AS units,
       sum(n)::BIGINT AS rows, list(s::DECIMAL(23,3) ORDER BY MEINH ASC NULLS FIRST) AS stock_by_unit
FROM u GROUP BY 1, 2 HAVING count(*) >= 2
"""

PRICE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, {_strict_iso('_batch_date')} AS bd FROM price_conditions WHERE KBETR IS NOT NULL),
k AS (
    SELECT KNUMV, KPOSN, STUNR, ZAEHK, count(DISTINCT KBETR) AS versions, min(bd) AS first_batch, max(bd) AS last_batch
    FROM r GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT KBETR) >= 2),
fa AS (SELECT k.*, (SELECT min(KBETR) FROM r WHERE r.KNUMV = k.KNUMV AND r.KPOSN = k.KPOSN AND r.STUNR = k.STUNR
                     AND r.ZAEHK = k.ZAEHK AND r.bd = k.first_batch) AS first_amount,
               (SELECT max(KBETR) FROM r WHERE r.KNUMV = k.KNUMV AND r.KPOSN = k.KPOSN AND r.STUNR = k.STUNR
                     AND r.ZAEHK = k.ZAEHK AND r.bd = k.last_batch) AS last_amount FROM k)
SELECT fa.KNUMV, fa.KPOSN, fa.STUNR, fa.ZAEHK, max(r.KSCHL) AS KSCHL, max(r.MATNR) AS MATNR, max(r.WERKS) AS WERKS,
       fa.first_batch, fa.last_batch, fa.first_amount, fa.last_amount, fa.versions::BIGINT AS versions
FROM fa JOIN r ON r.KNUMV = fa.KNUMV AND r.KPOSN = fa.KPOSN AND r.STUNR = fa.STUNR AND r.ZAEHK = fa.ZAEHK
     AND r.bd = fa.last_batch AND r.KBETR = fa.last_amount
GROUP BY fa.KNUMV, fa.KPOSN, fa.STUNR, fa.ZAEHK, fa.first_batch, fa.last_batch, fa.first_amount, fa.last_amount, fa.versions
"""

DAILY_PRICE_HISTORY_SQL = f"""
WITH b AS (
    SELECT *, {_strict_iso('_batch_date')} AS bd FROM price_conditions
    WHERE KSCHL = 'PR00' AND MATNR IS NOT NULL AND WERKS IS NOT NULL AND KBETR IS NOT NULL),
pairs AS (SELECT DISTINCT MATNR, WERKS FROM b WHERE bd <= DATE '2026-05-19'),
days AS (SELECT k, DATE '2026-05-20' - k::INTEGER AS d FROM range(1, 8) t(k)),
eff AS (
    SELECT p.MATNR, p.WERKS, days.k,
           (SELECT b.KBETR FROM b WHERE b.MATNR = p.MATNR AND b.WERKS = p.WERKS AND b.bd <= days.d
            ORDER BY b.bd DESC, b.KNUMV DESC, b.KPOSN DESC, b.STUNR DESC, b.ZAEHK DESC, b.KBETR DESC LIMIT 1)::DOUBLE AS price
    FROM pairs p CROSS JOIN days)
SELECT MATNR AS item_id, WERKS AS store_id, list(price ORDER BY k DESC) AS price_history_7d,
       count(price)::INTEGER AS days_known
FROM eff GROUP BY 1, 2
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT * FROM stock_changes), e AS (SELECT * FROM expiry_changes), p AS (SELECT * FROM price_conditions),
flags AS (
    SELECT 'stock_changes' AS feed, 'null_op' AS problem, count(*) FILTER (WHERE _cdc_op IS NULL) AS rows FROM s
    UNION ALL SELECT 'stock_changes', 'unknown_op', count(*) FILTER (WHERE _cdc_op IS NOT NULL AND _cdc_op NOT IN ('I','U','D')) FROM s
    UNION ALL SELECT 'stock_changes', 'null_quantity', count(*) FILTER (WHERE LABST IS NULL) FROM s
    UNION ALL SELECT 'stock_changes', 'negative_quantity', count(*) FILTER (WHERE LABST < 0) FROM s
    UNION ALL SELECT 'stock_changes', 'late', count(*) FILTER (WHERE _cdc_ts IS NULL OR _ingest_ts > _cdc_ts + INTERVAL 1 HOUR) FROM s
    UNION ALL SELECT 'stock_changes', 'exact_duplicate', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) FROM s)
    UNION ALL SELECT 'expiry_changes', 'null_op', count(*) FILTER (WHERE _cdc_op IS NULL) FROM e
    UNION ALL SELECT 'expiry_changes', 'unknown_op', count(*) FILTER (WHERE _cdc_op IS NOT NULL AND _cdc_op NOT IN ('I','U','D')) FROM e
    UNION ALL SELECT 'expiry_changes', 'null_quantity', count(*) FILTER (WHERE ANZME IS NULL) FROM e
    UNION ALL SELECT 'expiry_changes', 'negative_quantity', count(*) FILTER (WHERE ANZME < 0) FROM e
    UNION ALL SELECT 'expiry_changes', 'late', count(*) FILTER (WHERE _cdc_ts IS NULL OR _ingest_ts > _cdc_ts + INTERVAL 1 HOUR) FROM e
    UNION ALL SELECT 'expiry_changes', 'bad_expiry', count(*) FILTER (WHERE ({_STRICT_VFDAT}) IS NULL) FROM e
    UNION ALL SELECT 'expiry_changes', 'exact_duplicate', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) FROM e)
    UNION ALL SELECT 'price_conditions', 'null_type', count(*) FILTER (WHERE KSCHL IS NULL) FROM p
    UNION ALL SELECT 'price_conditions', 'null_amount', count(*) FILTER (WHERE KBETR IS NULL) FROM p
    UNION ALL SELECT 'price_conditions', 'zero_base_price', count(*) FILTER (WHERE KSCHL = 'PR00' AND KBETR = 0) FROM p
    UNION ALL SELECT 'price_conditions', 'null_item_or_store', count(*) FILTER (WHERE MATNR IS NULL OR WERKS IS NULL) FROM p
    UNION ALL SELECT 'price_conditions', 'exact_duplicate', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) FROM p))
SELECT feed, problem, rows::BIGINT AS rows FROM flags WHERE rows > 0
"""


def _late(table: str) -> str:
    due = ("CASE WHEN _cdc_ts <= date_trunc('day', _cdc_ts) + INTERVAL 6 HOUR THEN date_trunc('day', _cdc_ts) "
           "+ INTERVAL 6 HOUR ELSE date_trunc('day', _cdc_ts) + INTERVAL 30 HOUR END")
    after = ("CASE WHEN _ingest_ts <= date_trunc('day', _ingest_ts) + INTERVAL 6 HOUR THEN date_trunc('day', _ingest_ts) "
             "+ INTERVAL 6 HOUR ELSE date_trunc('day', _ingest_ts) + INTERVAL 30 HOUR END")
    return f"""
SELECT '{table}' AS feed, due::DATE AS refresh_date, count(*) AS late_rows,
       max(epoch_us(_ingest_ts) - epoch_us(due)) / 3600e6 AS max_delay_hours,
       max(date_diff('day', due::DATE, after::DATE))::INTEGER AS missed_refreshes_max
FROM (SELECT _ingest_ts, {due} AS due, {after} AS after FROM {table} WHERE _cdc_ts IS NOT NULL)
WHERE _ingest_ts > due GROUP BY 1, 2
"""


LATE_ARRIVALS_SQL = _late("stock_changes") + " UNION ALL " + _late("expiry_changes")

PRICE_BATCH_INGEST_SQL = f"""
SELECT *, {_strict_iso('_batch_date')} AS batch_date, {_strict_compact('DATAB')} AS valid_from,
       {_strict_compact('DATBI')} AS valid_to
FROM price_conditions WHERE ({_strict_iso('_batch_date')}) IS NOT NULL
"""

SALES_VELOCITY_SQL = """
SELECT store_id, item_id, sum(quantity)::DECIMAL(23,3) AS units_7d, sum(quantity)::DOUBLE / 7 AS sales_velocity_7d
FROM (SELECT DISTINCT ON (receipt_id, line_no) * FROM pos_lines
      WHERE item_id IS NOT NULL AND sold_at::DATE BETWEEN DATE '2026-05-13' AND DATE '2026-05-19')
GROUP BY 1, 2
"""

WEATHER_SIGNAL_SQL = """
WITH v AS (SELECT DISTINCT store_id, observed_at, source, temperature_c FROM weather_obs
           WHERE temperature_c IS NOT NULL AND temperature_c > -90),
t AS (SELECT store_id, observed_at, coalesce(avg(temperature_c) FILTER (WHERE source = 'primary'),
                                             avg(temperature_c) FILTER (WHERE source <> 'primary')) AS temp
      FROM v GROUP BY 1, 2),
d AS (SELECT store_id, observed_at::DATE AS day, avg(temp) AS temp_mean FROM t GROUP BY 1, 2)
SELECT store_id, day, temp_mean, m AS temp_mean_30d, temp_mean - m AS weather_signal FROM (
    SELECT *, avg(temp_mean) OVER (PARTITION BY store_id ORDER BY day
                                   RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS m FROM d)
"""

INVENTORY_AGE_SQL = f"""
SELECT MATNR AS item_id, WERKS AS store_id, max(d) AS last_receipt_date,
       date_diff('day', max(d), DATE '2026-05-20')::INTEGER AS inventory_age_days
FROM (SELECT MATNR, WERKS, {_strict_compact('BUDAT')} AS d FROM goods_receipts WHERE BWART = '101')
WHERE d <= DATE '2026-05-20' GROUP BY 1, 2
"""

CORRECTED_FRESHNESS_LEDGER_SQL = f"""
WITH ce AS ({CURRENT_EXPIRY_STATE_SQL}),
cs AS ({CURRENT_STOCK_STATE_SQL}),
exp AS (SELECT MATNR AS item_id, WERKS AS store_id, min(expiry_date) AS expiry_date, max(last_change_ts) AS last_sled_update
        FROM ce GROUP BY 1, 2),
stk AS (SELECT MATNR AS item_id, WERKS AS store_id, MEINH AS uom, sum(LABST) AS stock, max(last_change_ts) AS last_stock_update
        FROM cs GROUP BY 1, 2, 3),
base AS (SELECT *, {_strict_iso('_batch_date')} AS batch_date FROM price_conditions WHERE KSCHL = 'PR00'),
latest AS (
    SELECT MATNR AS item_id, WERKS AS store_id, KBETR AS latest_price FROM (
        SELECT *, row_number() OVER (PARTITION BY MATNR, WERKS ORDER BY batch_date DESC NULLS LAST,
               KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST,
               KBETR DESC NULLS LAST) AS rn FROM base) WHERE rn = 1),
recent AS (SELECT MATNR AS item_id, WERKS AS store_id, avg(KBETR::DOUBLE) AS mean_price
           FROM base WHERE batch_date >= DATE '2026-05-13' GROUP BY 1, 2),
vel AS ({SALES_VELOCITY_SQL}),
wx AS (SELECT store_id, weather_signal FROM ({WEATHER_SIGNAL_SQL}) WHERE day = DATE '2026-05-19'),
age AS ({INVENTORY_AGE_SQL}),
j AS (
    SELECT e.item_id, e.store_id, s.uom, s.stock, e.last_sled_update, s.last_stock_update, l.latest_price, t.mean_price,
           date_sub('hour', TIMESTAMP '2026-05-20 06:00:00', (e.expiry_date + 1)::TIMESTAMP) AS hours,
           coalesce(v.sales_velocity_7d, 0.0) AS vel, w.weather_signal, a.inventory_age_days
    FROM exp e JOIN stk s USING (item_id, store_id)
    LEFT JOIN latest l USING (item_id, store_id) LEFT JOIN recent t USING (item_id, store_id)
    LEFT JOIN vel v USING (store_id, item_id) LEFT JOIN age a USING (store_id, item_id)
    LEFT JOIN wx w USING (store_id))
SELECT item_id, store_id, uom, coalesce(latest_price, 3.49)::DECIMAL(15,2) AS current_price,
       stock::DECIMAL(23,3) AS stock, hours::BIGINT AS shelf_life_hours, inventory_age_days,
       CASE WHEN vel > 0 THEN stock::DOUBLE / vel END AS stock_pressure, 6 AS hour_of_day,
       vel::DOUBLE AS sales_velocity_7d, weather_signal, coalesce(mean_price, 3.49) AS price_history_7d,
       last_sled_update, last_stock_update, TIMESTAMPTZ '2026-05-20 06:00:00+00' AS _silver_ts
FROM j WHERE hours > 0 AND stock > 0
"""

CORRECTED_MARKDOWNS_SQL = MARKDOWN_REFRESH_SQL.replace(
    f"WITH ledger AS ({FRESHNESS_LEDGER_SQL})", f"WITH ledger AS ({CORRECTED_FRESHNESS_LEDGER_SQL})"
)

FEATURE_SNAPSHOTS_SQL = f"""
WITH days AS (SELECT (DATE '2026-05-14' + k::INTEGER) AS snapshot_date,
                     (DATE '2026-05-14' + k::INTEGER)::TIMESTAMP + INTERVAL 6 HOUR AS as_of FROM range(0, 7) t(k)),
ex AS (SELECT days.*, MATNR, WERKS, _cdc_ts, {_STRICT_VFDAT} AS d FROM expiry_changes JOIN days
       ON _ingest_ts::TIMESTAMP <= days.as_of WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D'),
exp AS (SELECT snapshot_date, as_of, MATNR AS item_id, WERKS AS store_id, min(d) AS expiry_date,
               max(_cdc_ts) AS last_sled_update FROM ex WHERE d IS NOT NULL GROUP BY 1, 2, 3, 4),
stk AS (SELECT snapshot_date, MATNR AS item_id, WERKS AS store_id, MEINH AS uom, sum(LABST) AS stock,
               max(_cdc_ts) AS last_stock_update FROM stock_changes JOIN days ON _ingest_ts::TIMESTAMP <= days.as_of
        WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D' GROUP BY 1, 2, 3, 4),
base AS (SELECT days.snapshot_date, p.*, {_strict_iso('_batch_date')} AS batch_date FROM price_conditions p
         JOIN days ON p._ingest_ts::TIMESTAMP <= days.as_of WHERE KSCHL = 'PR00'),
latest AS (
    SELECT snapshot_date, MATNR AS item_id, WERKS AS store_id, KBETR AS latest_price FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, MATNR, WERKS ORDER BY batch_date DESC NULLS LAST,
               KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST,
               KBETR DESC NULLS LAST) AS rn FROM base) WHERE rn = 1),
recent AS (SELECT snapshot_date, MATNR AS item_id, WERKS AS store_id, avg(KBETR::DOUBLE) AS mean_price
           FROM base WHERE batch_date >= snapshot_date - 7 GROUP BY 1, 2, 3),
j AS (
    SELECT e.snapshot_date, e.as_of, e.item_id, e.store_id, s.uom, s.stock, e.last_sled_update, s.last_stock_update,
           l.latest_price, t.mean_price, date_sub('hour', e.as_of, (e.expiry_date + 1)::TIMESTAMP) AS hours
    FROM exp e JOIN stk s USING (snapshot_date, item_id, store_id)
    LEFT JOIN latest l USING (snapshot_date, item_id, store_id) LEFT JOIN recent t USING (snapshot_date, item_id, store_id))
SELECT snapshot_date, item_id, store_id, uom, coalesce(latest_price, 3.49)::DECIMAL(15,2) AS current_price,
       stock::DECIMAL(23,3) AS stock, hours::BIGINT AS shelf_life_hours, floor(hours / 24)::INTEGER AS inventory_age_days,
       CASE WHEN mean_price IS NULL OR mean_price = 0 THEN 1.0 ELSE stock::DOUBLE / mean_price END AS stock_pressure,
       6 AS hour_of_day, 5.0::DOUBLE AS sales_velocity_7d, 0.5::DOUBLE AS weather_signal,
       coalesce(mean_price, 3.49) AS price_history_7d, last_sled_update, last_stock_update,
       (as_of AT TIME ZONE 'UTC') AS _silver_ts
FROM j WHERE hours > 0 AND stock > 0
"""

_ISO_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?"

_UPLOAD_LINES = rf"""
c AS (
    SELECT *, regexp_replace(CASE WHEN store_id IS NULL OR store_id = '' THEN 'BE01' ELSE store_id END,
                             '[^A-Za-z0-9]', '', 'g') AS store,
           CASE WHEN regexp_full_match(expiry_date, '{_ISO_DATE_TIME}')
                THEN try_strptime(substr(expiry_date, 1, 10), '%Y-%m-%d')::DATE END AS exp
    FROM upload_rows),
r AS (
    SELECT *, CASE WHEN item_id IS NULL OR item_id = '' THEN 'missing_item'
                   WHEN current_price IS NULL OR NOT regexp_full_match(current_price, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
                   WHEN exp IS NULL THEN 'bad_expiry' END AS reason FROM c)
"""

UPLOAD_REJECTS_SQL = f"""
WITH {_UPLOAD_LINES}
SELECT file_name, line_no, store AS store_id, received_at, item_id, current_price, expiry_date, reason
FROM r WHERE reason IS NOT NULL
"""

STORE_UPLOAD_INGEST_SQL = f"""
WITH {_UPLOAD_LINES},
g AS (
    SELECT store AS store_id, (received_at AT TIME ZONE 'UTC')::DATE AS upload_date, line_no, file_name, item_id,
           CASE WHEN name_fr IS NULL OR name_fr = '' THEN item_id ELSE name_fr END AS name_fr,
           CASE WHEN name_nl IS NULL OR name_nl = '' THEN item_id ELSE name_nl END AS name_nl,
           round(try_cast(current_price AS DECIMAL(38,10)), 2)::DECIMAL(15,2) AS current_price,
           try_cast(stock AS DOUBLE) AS stock,
           greatest(0, (epoch_ms((exp + 1)::TIMESTAMP) - 1 - epoch_ms(received_at) + 1800000) // 3600000)::BIGINT AS h,
           CASE WHEN try_cast(sales_velocity_7d AS DOUBLE) IS NULL OR try_cast(sales_velocity_7d AS DOUBLE) = 0
                THEN 5.0 ELSE try_cast(sales_velocity_7d AS DOUBLE) END AS sales_velocity_7d,
           received_at
    FROM r WHERE reason IS NULL),
k AS (SELECT *, rank() OVER (PARTITION BY store_id, upload_date ORDER BY received_at DESC, file_name DESC) AS rk FROM g),
t AS (SELECT *, {_TIER_COLUMNS} FROM k WHERE rk = 1),
d AS (SELECT *, CASE WHEN risk >= 0.90 THEN 0.40 WHEN risk >= 0.70 THEN 0.30
                     WHEN risk >= 0.50 THEN 0.20 ELSE 0.05 END::DECIMAL(3,2) AS disc FROM t)
SELECT store_id, upload_date, line_no, file_name, item_id, name_fr, name_nl, current_price, stock,
       h AS hours_to_close, sales_velocity_7d, risk::DOUBLE AS expiry_risk, disc::DOUBLE AS discount_pct,
       round(current_price * (1 - disc), 2)::DECIMAL(15,2) AS recommended_price,
       round(least(0.60 + 0.39 * risk, 0.99), 2)::DOUBLE AS confidence,
       disc > 0.5 AS manager_required, disc >= 0.05 AS recommended, received_at AS upload_ts
FROM d
"""

UPLOAD_PRESENCE_SQL = f"""
SELECT store_id, count(*) AS rows, 1::BIGINT AS files, max(upload_ts) AS latest_upload_ts
FROM ({STORE_UPLOAD_INGEST_SQL}) WHERE upload_date = DATE '2026-05-20' GROUP BY store_id
"""

STORE_QUEUE_SQL = f"""
WITH u AS (SELECT * FROM ({STORE_UPLOAD_INGEST_SQL}) WHERE upload_date = DATE '2026-05-20'),
recs AS ({MARKDOWN_REFRESH_SQL}),
both_sides AS (
    SELECT store_id, 'upload' AS source, item_id, NULL::VARCHAR AS uom, line_no, name_fr, name_nl, current_price,
           stock, hours_to_close, sales_velocity_7d, expiry_risk, discount_pct, recommended_price, confidence,
           manager_required, recommended FROM u
    UNION ALL
    SELECT r.store_id, 'ledger', r.item_id, r.uom, NULL::INTEGER, coalesce(n.name_fr, r.item_id),
           coalesce(n.name_nl, r.item_id), r.current_price, r.stock::DOUBLE, r.hours_to_close, r.sales_velocity_7d,
           r.expiry_risk, r.discount_pct, r.recommended_price, r.confidence, r.manager_required, r.recommended
    FROM recs r LEFT JOIN item_names n ON n.item_id = r.item_id
    WHERE r.recommended AND r.store_id NOT IN (SELECT DISTINCT store_id FROM u))
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY discount_pct DESC, item_id ASC,
           line_no ASC NULLS FIRST, uom ASC NULLS FIRST)::INTEGER AS position, *  EXCLUDE (store_id)
FROM both_sides
"""

PENDING_ITEMS_SQL = rf"""
WITH {_UPLOAD_LINES},
q AS ({STORE_QUEUE_SQL}),
ws AS (SELECT store AS store_id, max(received_at) AS window_start FROM r
       WHERE (received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-05-20' GROUP BY 1),
dd AS (
    SELECT d.*, coalesce(d.store_id, 'BE01') AS store FROM decisions d
    WHERE ts <= {AS_OF} AND (action IN ('reject', 'undo') OR (action = 'approve' AND item_id IS NOT NULL
          AND discount_pct IS NOT NULL AND NOT (discount_pct > 0.5 AND NOT coalesce(manager_override, false))))),
win AS (
    SELECT dd.* FROM dd LEFT JOIN ws ON ws.store_id = dd.store
    WHERE dd.ts > coalesce(ws.window_start, TIMESTAMPTZ '2026-05-20 00:00:00+00')),
seq AS (
    SELECT *, lead(action) OVER (PARTITION BY store, item_id ORDER BY ts, decision_id) AS next_action,
              lead(ts) OVER (PARTITION BY store, item_id ORDER BY ts, decision_id) AS next_ts FROM win),
hidden AS (
    SELECT DISTINCT store AS store_id, item_id FROM seq
    WHERE action IN ('approve', 'reject')
      AND NOT (action = 'approve' AND coalesce(next_action = 'undo' AND next_ts <= ts + INTERVAL 30 SECOND, false)))
SELECT q.* FROM q WHERE NOT EXISTS (
    SELECT 1 FROM hidden h WHERE h.store_id = q.store_id AND h.item_id = q.item_id)
"""

QUEUE_CARDS_SQL = f"""
SELECT store_id, position,
       {{'item_id': item_id, 'name_fr': name_fr, 'name_nl': name_nl, 'current_price': current_price::DOUBLE,
         'stock': stock, 'hours_to_close': hours_to_close, 'sales_velocity_7d': sales_velocity_7d}} AS item,
       {{'discount_pct': discount_pct, 'recommended_price': recommended_price::DOUBLE, 'confidence': confidence,
         'manager_required': manager_required}} AS rec
FROM ({PENDING_ITEMS_SQL})
"""


def _short(col: str) -> str:
    return (f"CASE WHEN length({col}) <= 42 THEN {col} ELSE "
            f"regexp_replace(substr({col}, 1, 42), '\\s+\\S*$', '') || '…' END")


CARD_TEXTS_SQL = f"""
WITH p AS ({PENDING_ITEMS_SQL}),
v AS (SELECT *, CASE WHEN stock = floor(stock) THEN floor(stock)::BIGINT::VARCHAR ELSE stock::VARCHAR END AS n,
             round(sales_velocity_7d::VARCHAR::DECIMAL(20,10), 0)::BIGINT::VARCHAR AS v,
             hours_to_close::VARCHAR AS h,
             round(discount_pct::VARCHAR::DECIMAL(20,10) * 100, 0)::BIGINT::VARCHAR AS pc,
             round(confidence::VARCHAR::DECIMAL(20,10) * 100, 0)::BIGINT::VARCHAR AS c FROM p)
SELECT store_id, position, {_short('name_fr')} AS display_fr, {_short('name_nl')} AS display_nl,
       n || ' unités. Vente prévue : ' || v || '. Expire dans ' || h || 'h.' AS reason_fr,
       n || ' stuks. Verwachte verkoop : ' || v || '. Vervalt in ' || h || 'u.' AS reason_nl,
       '−' || pc || ' %' AS discount_label,
       c || ' % confiance' AS confidence_fr, c || ' % betrouwbaarheid' AS confidence_nl
FROM v
"""

REVIEW_BANDS_SQL = f"""
SELECT store_id, position,
       CASE WHEN discount_pct >= 0.40 THEN 'red' WHEN discount_pct >= 0.30 THEN 'orange'
            WHEN discount_pct IS NOT NULL THEN 'yellow' END AS discount_band,
       CASE WHEN confidence < 0.5 THEN 'red' WHEN confidence < 0.75 THEN 'yellow'
            WHEN confidence IS NOT NULL THEN 'green' END AS confidence_band,
       confidence < 0.5 AS review
FROM ({PENDING_ITEMS_SQL})
"""

UPLOAD_VS_LEDGER_PRICING_SQL = f"""
WITH u AS (SELECT * FROM ({STORE_UPLOAD_INGEST_SQL}) WHERE upload_date = DATE '2026-05-20'),
recs AS ({MARKDOWN_REFRESH_SQL})
SELECT u.store_id, u.item_id, u.line_no, r.uom, u.hours_to_close AS hours_upload, u.discount_pct AS discount_upload,
       r.hours_to_close AS hours_ledger, r.discount_pct AS discount_ledger,
       u.discount_pct = r.discount_pct AS same_discount,
       (u.recommended_price - r.recommended_price)::DECIMAL(16,2) AS price_gap
FROM u JOIN recs r ON u.store_id = r.store_id AND u.item_id = r.item_id
"""

ACTIVE_APPROVALS_SQL = f"""
WITH q AS (SELECT DISTINCT store_id, item_id FROM ({STORE_QUEUE_SQL}))
SELECT d.decision_id, coalesce(d.store_id, 'BE01') AS store_id, d.item_id,
       EXISTS (SELECT 1 FROM q WHERE q.store_id = coalesce(d.store_id, 'BE01') AND q.item_id = d.item_id) AS active
FROM decisions d WHERE d.action = 'approve' AND (d.ts AT TIME ZONE 'UTC')::DATE = DATE '2026-05-20'
"""

_RECORD = "lpad((((decision_id::HUGEINT * 2654435761) % 10000000000 + 10000000000) % 10000000000)::VARCHAR, 10, '0')"

APPROVAL_PROCESSING_SQL = f"""
WITH a AS (
    SELECT decision_id, ts, coalesce(store_id, 'BE01') AS store_id, item_id, discount_pct,
           (ts AT TIME ZONE 'UTC')::DATE AS day,
           CASE WHEN item_id IS NULL OR item_id = '' OR discount_pct IS NULL THEN 'invalid'
                WHEN discount_pct > 0.5 AND NOT coalesce(manager_override, false) THEN 'manager_approval_required'
           END AS guard
    FROM decisions WHERE action = 'approve'),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, day ORDER BY ts, decision_id) AS rn
      FROM a WHERE guard IS NULL),
s AS (SELECT a.*, coalesce(a.guard, CASE WHEN r.rn = 1 THEN 'zmkd_queued' ELSE 'already_applied' END) AS status
      FROM a LEFT JOIN r USING (decision_id))
SELECT decision_id, ts, store_id, item_id, discount_pct, status,
       CASE WHEN status = 'zmkd_queued' THEN {_RECORD} END AS condition_record,
       CASE WHEN status = 'zmkd_queued' THEN 'ZMKD' END AS condition_type,
       CASE WHEN status = 'zmkd_queued' THEN 'A004' END AS "table",
       CASE WHEN status = 'zmkd_queued' THEN day END AS valid_from,
       CASE WHEN status = 'zmkd_queued' THEN day + 1 END AS valid_to
FROM s
"""

REJECTION_LOG_SQL = """
SELECT decision_id, ts, coalesce(store_id, 'BE01') AS store_id, item_id,
       CASE WHEN item_id IS NULL OR item_id = '' THEN 'invalid' ELSE 'rejected' END AS status,
       coalesce(reason_code, 'associate_judgement') AS reason_code
FROM decisions WHERE action = 'reject'
"""

CONDITION_OUTBOX_SQL = f"""
SELECT decision_id, 'ZMKD' AS COND_TYPE, '1000' AS SALESORG, '10' AS DISTR_CHAN, item_id AS MATERIAL,
       store_id AS PLANT, '%' AS COND_UNIT, round(discount_pct * 100, 2)::DECIMAL(20,2)::VARCHAR AS COND_VALUE,
       strftime(valid_from, '%Y%m%d') AS VALID_FROM, strftime(valid_to, '%Y%m%d') AS VALID_TO, 'A' AS CALC_TYPE
FROM ({APPROVAL_PROCESSING_SQL}) WHERE status = 'zmkd_queued'
"""

_REPLY_PARTS = """rp AS (SELECT decision_id, COND_REC_NO,
              coalesce(len(list_filter(messages, lambda m: m.TYPE IN ('E', 'A'))) > 0, false) AS fails, messages
       FROM replies),
agg AS (
    SELECT decision_id, bool_or(NOT fails) AS ok,
           max(CASE WHEN NOT fails AND COND_REC_NO IS NOT NULL AND COND_REC_NO <> '' THEN COND_REC_NO END) AS rec_no
    FROM rp GROUP BY 1),
errs AS (
    SELECT decision_id, string_agg(DISTINCT t, '; ' ORDER BY t) AS error_text FROM (
        SELECT decision_id, coalesce(m.ID, 'null') || '/' || coalesce(m.NUMBER, 'null') || ': ' ||
               coalesce(m.MESSAGE, 'null') AS t
        FROM (SELECT decision_id, unnest(messages) AS m FROM rp)
        WHERE m.TYPE IN ('E', 'A')) GROUP BY 1)"""

REPLY_RECONCILIATION_SQL = f"""
WITH o AS (SELECT decision_id, store_id, item_id, condition_record FROM ({APPROVAL_PROCESSING_SQL})
           WHERE status = 'zmkd_queued'),
{_REPLY_PARTS}
SELECT o.decision_id, o.store_id, o.item_id,
       CASE WHEN agg.ok THEN 'confirmed' WHEN agg.decision_id IS NOT NULL THEN 'failed' ELSE 'pending' END AS status,
       CASE WHEN agg.ok THEN coalesce(CASE WHEN length(rec_no) < 10 THEN lpad(rec_no, 10, '0') ELSE rec_no END,
                                      o.condition_record) END AS condition_record,
       CASE WHEN agg.decision_id IS NOT NULL AND NOT agg.ok THEN errs.error_text END AS error_text
FROM o LEFT JOIN agg USING (decision_id) LEFT JOIN errs USING (decision_id)
"""

SETTLED_APPROVALS_SQL = f"""
WITH a AS (SELECT * EXCLUDE (status), CASE WHEN status IN ('invalid', 'manager_approval_required') THEN status END AS guard,
                  (ts AT TIME ZONE 'UTC')::DATE AS day FROM ({APPROVAL_PROCESSING_SQL})),
{_REPLY_PARTS},
v AS (SELECT a.decision_id, agg.decision_id IS NOT NULL AND NOT agg.ok AS failed, agg.ok, rec_no, error_text,
             row_number() OVER k AS attempt,
             coalesce(sum(CASE WHEN agg.decision_id IS NOT NULL AND NOT agg.ok THEN 0 ELSE 1 END)
                      OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
      FROM a LEFT JOIN agg USING (decision_id) LEFT JOIN errs USING (decision_id) WHERE guard IS NULL
      WINDOW k AS (PARTITION BY store_id, item_id, day ORDER BY decision_id))
SELECT decision_id, ts, store_id, item_id, discount_pct,
       CASE WHEN guard IS NOT NULL THEN guard WHEN held > 0 THEN 'already_applied' WHEN ok THEN 'confirmed'
            WHEN failed THEN 'failed' ELSE 'pending' END AS status,
       CASE WHEN held = 0 THEN attempt END AS attempt,
       CASE WHEN held = 0 AND ok THEN coalesce(CASE WHEN length(rec_no) < 10 THEN lpad(rec_no, 10, '0') ELSE rec_no END,
                                               {_RECORD}) END AS condition_record,
       CASE WHEN held = 0 AND failed THEN error_text END AS error_text
FROM a LEFT JOIN v USING (decision_id)
"""

APPROVAL_OUTCOMES_SQL = f"""
WITH acts AS (SELECT decision_id, action, coalesce(store_id, 'BE01') AS store_id, (ts AT TIME ZONE 'UTC')::DATE AS day
              FROM decisions WHERE action IN ('approve', 'reject', 'undo')),
ap AS ({APPROVAL_PROCESSING_SQL}),
rc AS ({REPLY_RECONCILIATION_SQL})
SELECT acts.store_id, acts.day,
       count(*) FILTER (WHERE action = 'approve') AS approvals,
       count(*) FILTER (WHERE action = 'reject') AS rejections,
       count(*) FILTER (WHERE action = 'undo') AS undos,
       count(*) FILTER (WHERE ap.status = 'zmkd_queued') AS queued,
       count(*) FILTER (WHERE ap.status = 'already_applied') AS already_applied,
       count(*) FILTER (WHERE ap.status = 'manager_approval_required') AS blocked,
       count(*) FILTER (WHERE ap.status = 'invalid') AS invalid,
       count(*) FILTER (WHERE rc.status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE rc.status = 'failed') AS failed,
       count(*) FILTER (WHERE rc.status = 'pending') AS pending
FROM acts LEFT JOIN ap USING (decision_id) LEFT JOIN rc USING (decision_id)
GROUP BY 1, 2
"""

TRAINING_FRAME_SQL = """
SELECT item_id, inventory_age_days::DOUBLE AS inventory_age_days, stock_pressure::DOUBLE AS stock_pressure,
       hour_of_day::DOUBLE AS hour_of_day, sales_velocity_7d::DOUBLE AS sales_velocity_7d,
       weather_signal::DOUBLE AS weather_signal,
       CASE WHEN price_history_7d IS NULL OR len(price_history_7d) = 0
                 OR len(list_filter(price_history_7d, lambda x: x IS NULL)) > 0 THEN NULL
            ELSE list_sum(price_history_7d) / len(price_history_7d) END AS price_history_mean,
       CASE WHEN shelf_life_hours < 6 THEN 1 ELSE 0 END AS expiry_label,
       CASE WHEN stock_pressure IS NULL OR shelf_life_hours IS NULL THEN NULL
            ELSE least(greatest(0.3 * stock_pressure::DECIMAL(20,10)
                 + 0.2 * (1 - shelf_life_hours::DECIMAL(20,10) / 10), 0), 0.5)::DOUBLE END AS discount_label
FROM item_features
"""

LABEL_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE expiry_label = 1) AS positives,
       count(*) FILTER (WHERE expiry_label = 0) AS negatives, count(discount_label) AS n_discount,
       avg(discount_label) AS mean, stddev_samp(discount_label) AS std, min(discount_label) AS min,
       quantile_cont(discount_label, 0.25) AS q1, quantile_cont(discount_label, 0.5) AS median,
       quantile_cont(discount_label, 0.75) AS q3, max(discount_label) AS max
FROM ({TRAINING_FRAME_SQL})
"""

# Intraday scores in exact arithmetic (DuckDB divides decimals in double precision):
# with n = min(8 - h, 8), confidence = 0.60 + 0.035 n + 0.0048 min(s, 25), and
# risk * 100 = (45 n + 8 min(s, 30)) / 6, rounded half up by integer division.
INTRADAY_MARKDOWN_SQL = """
WITH x AS (
    SELECT *, coalesce(shelf_life_hours < 8 AND stock > 10, false) AS rec,
           CASE WHEN shelf_life_hours < 4 THEN 0.40 WHEN shelf_life_hours < 6 THEN 0.30 ELSE 0.20 END::DECIMAL(3,2) AS d,
           least(8 - shelf_life_hours, 8)::BIGINT AS n FROM item_features)
SELECT item_id, rec AS recommended,
       CASE WHEN rec THEN d::DOUBLE END AS discount_pct,
       CASE WHEN rec THEN round(current_price * (1 - d), 2)::DECIMAL(15,2) END AS recommended_price,
       CASE WHEN rec THEN round(least(0.60 + 0.035 * n + 0.0048 * least(stock, 25), 0.99), 2)::DOUBLE END AS confidence,
       CASE WHEN rec THEN least(((45 * n + 8 * least(stock, 30) + 3) // 6)::DECIMAL(10,0) / 100, 0.99)::DOUBLE END AS expiry_risk,
       CASE WHEN rec THEN d > 0.5 END AS manager_required,
       CASE WHEN rec THEN coalesce(sales_velocity_7d::DOUBLE, 4.0) END AS sales_velocity_7d
FROM x
"""

RULE_RISK_METRICS_SQL = """
WITH s AS (
    SELECT CASE WHEN shelf_life_hours < 6 THEN 1 ELSE 0 END AS label,
           CASE WHEN shelf_life_hours < 24 THEN 0.95 WHEN shelf_life_hours < 48 THEN 0.75
                WHEN shelf_life_hours < 72 THEN 0.55 ELSE 0.20 END AS score
    FROM item_features WHERE shelf_life_hours IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
             count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp
      FROM s),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM s GROUP BY score),
a AS (SELECT sum(g.p * (coalesce((SELECT sum(h.q) FROM g h WHERE h.score < g.score), 0) + 0.5 * g.q)) AS u FROM g)
SELECT n AS n_rows, pos AS positives, neg AS negatives,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + (pos - tp)) END AS f1,
       CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE u / (pos * neg) END AS roc_auc
FROM c, a
"""

STOCK_CHANGE_STREAM_SQL = "SELECT * FROM stock_changes"

EXPIRY_CHANGE_STREAM_SQL = f"SELECT *, {_STRICT_VFDAT} AS expiry_date FROM expiry_changes"

APPROVAL_STREAM_SQL = APPROVAL_PROCESSING_SQL.replace(
    "PARTITION BY store_id, item_id, day ORDER BY ts, decision_id", "PARTITION BY store_id, item_id, day ORDER BY decision_id"
)

FEATURE_HISTORY_RESEED_SQL = """
WITH new AS (
    SELECT * REPLACE ([current_price::DOUBLE, current_price::DOUBLE, current_price::DOUBLE, current_price::DOUBLE,
                       current_price::DOUBLE, current_price::DOUBLE, current_price::DOUBLE] AS price_history_7d,
                      NULL::DECIMAL(5,4) AS expiry_risk, NULL::DECIMAL(5,4) AS discount_pct)
    FROM item_features
    WHERE (price_history_7d IS NULL OR len(price_history_7d) = 0) AND current_price IS NOT NULL)
SELECT * FROM item_features WHERE item_id NOT IN (SELECT item_id FROM new)
UNION ALL SELECT * FROM new
"""

EXPIRY_QUARANTINE_SQL = f"""
SELECT *, 'bad_expiry' AS reason FROM expiry_changes
WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D' AND ({_STRICT_VFDAT}) IS NULL
"""

MARKDOWN_SELL_THROUGH_SQL = f"""
WITH ap AS ({APPROVAL_PROCESSING_SQL}),
q AS (SELECT decision_id, store_id, item_id, ts, valid_from AS day FROM ap WHERE status = 'zmkd_queued'),
rc AS ({REPLY_RECONCILIATION_SQL}),
p AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM pos_lines WHERE item_id IS NOT NULL),
u AS (SELECT q.decision_id, coalesce(sum(p.quantity), 0)::DOUBLE AS units_after FROM q LEFT JOIN p
      ON p.store_id = q.store_id AND p.item_id = q.item_id AND p.sold_at > q.ts
         AND p.sold_at <= q.ts + INTERVAL 24 HOUR GROUP BY 1)
SELECT q.store_id, q.day, count(*) AS markdowns, count(*) FILTER (WHERE rc.status = 'confirmed') AS confirmed,
       sum(coalesce(u.units_after, 0.0)) AS units_after
FROM q LEFT JOIN u USING (decision_id) LEFT JOIN rc USING (decision_id) GROUP BY 1, 2
"""

TILL_PRICE_VARIANCE_SQL = f"""
WITH ap AS ({APPROVAL_PROCESSING_SQL}),
m AS (SELECT ap.store_id, ap.item_id, ap.ts, ap.valid_to FROM ap JOIN ({REPLY_RECONCILIATION_SQL}) rc USING (decision_id)
      WHERE rc.status = 'confirmed'),
p AS (SELECT DISTINCT ON (receipt_id, line_no) *, (sold_at AT TIME ZONE 'UTC')::DATE AS day FROM pos_lines
      WHERE item_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
b AS (SELECT *, {_strict_iso('_batch_date')} AS bd FROM price_conditions WHERE KSCHL = 'PR00' AND KBETR IS NOT NULL),
days AS (SELECT DISTINCT store_id, item_id, day FROM p),
eff AS (SELECT store_id, item_id, day, KBETR AS price FROM (
            SELECT days.*, b.KBETR, row_number() OVER (PARTITION BY store_id, item_id, day ORDER BY bd DESC,
                   KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST, KBETR DESC) AS rn
            FROM days JOIN b ON b.MATNR = item_id AND b.WERKS = store_id AND bd <= day) WHERE rn = 1),
x AS (SELECT p.store_id, p.day, price, quantity * unit_price AS paid, quantity * (price - unit_price) AS gap,
             EXISTS (SELECT 1 FROM m WHERE m.store_id = p.store_id AND m.item_id = p.item_id AND m.ts <= p.sold_at
                                       AND m.valid_to >= p.day) AS marked
      FROM p LEFT JOIN eff ON eff.store_id = p.store_id AND eff.item_id = p.item_id AND eff.day = p.day)
SELECT store_id, day, count(*) AS n_lines, count(*) FILTER (WHERE price IS NULL) AS no_base_price,
       coalesce(sum(paid) FILTER (WHERE price IS NOT NULL), 0) AS revenue, coalesce(sum(gap), 0) AS price_variance,
       coalesce(sum(gap) FILTER (WHERE marked), 0) AS approved_variance
FROM x GROUP BY 1, 2
"""

WRITE_OFF_VALUE_SQL = f"""
WITH x AS ({EXPIRED_ON_SHELF_SQL}),
base AS (SELECT *, {_strict_iso('_batch_date')} AS bd FROM price_conditions WHERE KSCHL = 'PR00'),
latest AS (
    SELECT MATNR AS item_id, WERKS AS store_id, KBETR AS latest_price FROM (
        SELECT *, row_number() OVER (PARTITION BY MATNR, WERKS ORDER BY bd DESC NULLS LAST,
               KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST,
               KBETR DESC NULLS LAST) AS rn FROM base) WHERE rn = 1)
SELECT store_id, count(*) AS rows, count(DISTINCT item_id) AS items, sum(stock)::DOUBLE AS units,
       sum(stock * latest_price)::DOUBLE AS write_off_value,
       count(*) FILTER (WHERE latest_price IS NULL) AS unpriced_rows
FROM x LEFT JOIN latest USING (item_id, store_id) GROUP BY store_id
"""


def _feature_values(table: str) -> str:
    """SQL for a row per feature and row of ``table``, with null for NaN."""
    names = ("inventory_age_days", "stock_pressure", "hour_of_day", "sales_velocity_7d", "weather_signal", "price_history_mean")
    return " UNION ALL ".join(
        f"SELECT '{n}' AS feature, CASE WHEN NOT isnan({n}::DOUBLE) THEN {n}::DOUBLE END AS v FROM {table}" for n in names
    )


FEATURE_SKEW_SQL = f"""
WITH learned AS ({TRAINING_FRAME_SQL}),
priced AS (SELECT *, price_history_7d AS price_history_mean FROM ({FRESHNESS_LEDGER_SQL}) WHERE shelf_life_hours < 96),
t AS (SELECT feature, count(v) AS train_n, count(*) - count(v) AS train_missing, avg(v) AS train_mean,
             min(v) AS train_min, max(v) AS train_max
      FROM ({_feature_values("learned")}) GROUP BY feature),
s AS (SELECT feature, count(v) AS scored_n, count(*) - count(v) AS scored_missing, avg(v) AS scored_mean,
             min(v) AS scored_min, max(v) AS scored_max, avg((v < train_min OR v > train_max)::INT) AS outside_share
      FROM ({_feature_values("priced")}) JOIN t USING (feature) GROUP BY feature)
SELECT * FROM t JOIN s USING (feature)
"""


def _past_morning(day: dt.date) -> str:
    """Rows near expiry of the corrected ledger as it stood on ``day``, without prices that landed later."""
    ledger = CORRECTED_FRESHNESS_LEDGER_SQL.replace(
        "FROM price_conditions WHERE", f"FROM price_conditions WHERE _ingest_ts <= {AS_OF} AND"
    )
    for written, back in (("2026-05-13", 7), ("2026-05-19", 1), ("2026-05-20", 0)):
        ledger = ledger.replace(written, f"<{back}>")
    for back in (7, 1, 0):
        ledger = ledger.replace(f"<{back}>", str(day - dt.timedelta(days=back)))
    return f"SELECT DATE '{day}' AS snapshot_date, *, shelf_life_hours AS h FROM ({ledger}) WHERE shelf_life_hours < 96"


# Past mornings with the units sold until expiry, by comparing every row with every till line.
PAST_OUTCOMES_SQL = f"""
WITH m AS ({" UNION ALL ".join(_past_morning(dt.date(2026, 5, day)) for day in range(10, 17))}),
p AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM pos_lines),
s AS (SELECT m.snapshot_date, m.item_id, m.store_id, m.uom, sum(p.quantity) AS sold FROM m JOIN p
      ON p.item_id = m.item_id AND p.store_id = m.store_id AND p.uom = m.uom
         AND p.sold_at >= m._silver_ts AND p.sold_at < m._silver_ts + to_hours(m.h) GROUP BY 1, 2, 3, 4)
SELECT m.snapshot_date, m.item_id, m.store_id, m.uom, m.stock, m.h AS hours_to_close, {_TIER_COLUMNS.strip()}, m.current_price,
       m.inventory_age_days, m.stock_pressure, m.hour_of_day, m.sales_velocity_7d, m.weather_signal,
       m.price_history_7d AS price_history_mean, coalesce(s.sold, 0)::DECIMAL(23,3) AS sold,
       m.stock > coalesce(s.sold, 0) AS outlasts
FROM m LEFT JOIN s ON s.snapshot_date = m.snapshot_date AND s.item_id = m.item_id AND s.store_id = m.store_id AND s.uom = m.uom
"""

RISK_BACKTEST_SQL = f"""
SELECT snapshot_date, (hours_to_close // 24)::INTEGER AS days_left, max(risk)::DOUBLE AS expiry_risk, count(*) AS n_rows,
       count(*) FILTER (WHERE outlasts) AS outlasted, count(*) FILTER (WHERE outlasts) / count(*) AS observed_risk,
       coalesce(sum(stock - sold) FILTER (WHERE outlasts), 0)::DOUBLE AS units_left
FROM ({PAST_OUTCOMES_SQL}) GROUP BY 1, 2
"""

MARKDOWN_IMPACT_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, item_id, (ts AT TIME ZONE 'UTC')::DATE AS day FROM ({SETTLED_APPROVALS_SQL})
           WHERE status = 'confirmed' AND hour(ts AT TIME ZONE 'UTC') >= 6),
r AS (SELECT DISTINCT coalesce(store_id, 'BE01') AS store_id, item_id, (ts AT TIME ZONE 'UTC')::DATE AS day FROM decisions
      WHERE action = 'reject' AND hour(ts AT TIME ZONE 'UTC') >= 6)
SELECT (hours_to_close // 24)::INTEGER AS days_left,
       CASE WHEN c.day IS NOT NULL THEN 'marked_down' WHEN r.day IS NOT NULL THEN 'rejected' ELSE 'none' END AS response,
       count(*) AS n_rows, count(*) FILTER (WHERE outlasts) AS outlasted, sum(stock)::DOUBLE AS stock,
       sum(sold)::DOUBLE AS units_sold, coalesce(sum(stock - sold) FILTER (WHERE outlasts), 0)::DOUBLE AS units_left,
       coalesce(sum((stock - sold) * current_price) FILTER (WHERE outlasts), 0)::DOUBLE AS value_left
FROM ({PAST_OUTCOMES_SQL}) o
LEFT JOIN c ON c.store_id = o.store_id AND c.item_id = o.item_id AND c.day = o.snapshot_date
LEFT JOIN r ON r.store_id = o.store_id AND r.item_id = o.item_id AND r.day = o.snapshot_date
GROUP BY 1, 2
"""

MARKDOWN_RECONCILIATION_SQL = f"""
WITH a AS (SELECT store_id, item_id, (ts AT TIME ZONE 'UTC')::DATE AS valid_from, (discount_pct * 100)::DECIMAL(15,2) AS approved_pct
           FROM ({SETTLED_APPROVALS_SQL}) WHERE status = 'confirmed'),
z AS (SELECT *, {_strict_compact('DATAB')} AS valid_from, {_strict_iso('_batch_date')} AS batch FROM price_conditions
      WHERE KSCHL = 'ZMKD' AND KBETR IS NOT NULL AND MATNR IS NOT NULL AND WERKS IS NOT NULL),
e AS (SELECT WERKS AS store_id, MATNR AS item_id, valid_from, (-KBETR)::DECIMAL(15,2) AS erp_pct FROM z
      WHERE valid_from IS NOT NULL AND batch <= DATE '2026-05-20'
      QUALIFY row_number() OVER (PARTITION BY WERKS, MATNR, valid_from ORDER BY batch DESC, KNUMV DESC NULLS LAST,
              KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST, KBETR DESC) = 1)
SELECT store_id, item_id, valid_from,
       CASE WHEN erp_pct IS NULL THEN 'missing_in_erp' WHEN approved_pct IS NULL THEN 'not_confirmed'
            WHEN erp_pct = approved_pct THEN 'agreed' ELSE 'different_discount' END AS status, approved_pct, erp_pct
FROM a FULL JOIN e USING (store_id, item_id, valid_from) WHERE valid_from < DATE '2026-05-20'
"""
