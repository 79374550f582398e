-- Freshness ledger at 2026-05-20 06:00 UTC, for DuckDB over the raw feeds.
WITH live_expiry AS (
    SELECT MATNR, WERKS, _cdc_ts,
           CASE WHEN regexp_full_match(VFDAT, '[0-9]{8}') THEN try_strptime(VFDAT, '%Y%m%d')::DATE END AS d
    FROM expiry_changes WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D'
), exp AS (
    SELECT MATNR AS item_id, WERKS AS store_id, min(d) AS expiry_date, max(_cdc_ts) AS last_sled_update
    FROM live_expiry WHERE d IS NOT NULL GROUP BY 1, 2
), stk AS (
    SELECT MATNR AS item_id, WERKS AS store_id, MEINH AS uom, sum(LABST) AS stock, max(_cdc_ts) AS last_stock_update
    FROM stock_changes WHERE _cdc_op IS NOT NULL AND _cdc_op <> 'D' GROUP BY 1, 2, 3
), base AS (
    SELECT *, CASE WHEN regexp_full_match(_batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(_batch_date, '%Y-%m-%d')::DATE END AS batch_date
    FROM price_conditions WHERE KSCHL = 'PR00'
), latest AS (
    SELECT MATNR AS item_id, WERKS AS store_id, KBETR AS latest_price FROM (
        SELECT *, row_number() OVER (PARTITION BY MATNR, WERKS ORDER BY batch_date DESC NULLS LAST,
               KNUMV DESC NULLS LAST, KPOSN DESC NULLS LAST, STUNR DESC NULLS LAST, ZAEHK DESC NULLS LAST,
               KBETR DESC NULLS LAST) AS rn FROM base) WHERE rn = 1
), recent AS (
    SELECT MATNR AS item_id, WERKS AS store_id, avg(KBETR::DOUBLE) AS mean_price
    FROM base WHERE batch_date >= DATE '2026-05-13' GROUP BY 1, 2
), j AS (
    SELECT e.item_id, e.store_id, s.uom, s.stock, e.expiry_date, e.last_sled_update, s.last_stock_update,
           l.latest_price, t.mean_price,
           date_sub('hour', TIMESTAMP '2026-05-20 06:00:00', (e.expiry_date + 1)::TIMESTAMP) AS hours
    FROM exp e JOIN stk s USING (item_id, store_id)
    LEFT JOIN latest l USING (item_id, store_id)
    LEFT JOIN recent t USING (item_id, store_id)
)
SELECT item_id, store_id, uom,
       coalesce(latest_price, 3.49)::DECIMAL(15,2) AS current_price,
       stock::DECIMAL(23,3) AS stock,
       hours::BIGINT AS shelf_life_hours,
       floor(hours / 24)::INTEGER AS inventory_age_days,
       CASE WHEN mean_price IS NULL OR mean_price = 0 THEN 1.0 ELSE stock::DOUBLE / mean_price END AS stock_pressure,
       6 AS hour_of_day, 5.0::DOUBLE AS sales_velocity_7d, 0.5::DOUBLE AS weather_signal,
       coalesce(mean_price, 3.49) AS price_history_7d,
       last_sled_update, last_stock_update, TIMESTAMPTZ '2026-05-20 06:00:00+00' AS _silver_ts
FROM j WHERE hours > 0 AND stock > 0
