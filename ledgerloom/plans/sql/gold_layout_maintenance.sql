-- Reference result of the gold_layout_maintenance query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_demand_actual AS (
SELECT CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date, lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market, period, CASE WHEN regexp_full_match(actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_qty AS DECIMAL(18,4)) END AS actual_qty, CASE WHEN regexp_full_match(net_actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_actual_qty AS DECIMAL(18,4)) END AS net_actual_qty, CASE WHEN regexp_full_match(actual_revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_revenue AS DECIMAL(18,4)) END AS actual_revenue, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END, lpad(trim(material, ' '), 18, '0'), trim(market, ' ') ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, actual_qty ASC NULLS LAST, net_actual_qty ASC NULLS LAST, actual_revenue ASC NULLS LAST) AS rn_ FROM demand_actual) WHERE rn_ = 1)
),
clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
dim_product AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST) AS BIGINT) AS product_key, matnr, mtart, matkl, meins, ersda, DATE '2026-07-15' AS effective_from_date, CAST(NULL AS DATE) AS effective_to_date, TRUE AS is_current_flag FROM clean_material
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, DATE '2026-07-15', NULL, TRUE
),
dim_customer AS (
SELECT CAST(row_number() OVER (ORDER BY market) AS BIGINT) AS customer_key, market AS customer_id FROM (SELECT DISTINCT market FROM clean_demand_actual WHERE market IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
fact_demand_actual AS (
SELECT COALESCE(CAST(year(a.period_date) * 10000 + month(a.period_date) * 100 + day(a.period_date) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(c.customer_key, -1) AS customer_key,
 COALESCE(a.actual_qty, CAST(0 AS DECIMAL(18,4))) AS actual_quantity, COALESCE(a.net_actual_qty, CAST(0 AS DECIMAL(18,4))) AS net_actual_quantity, COALESCE(a.actual_revenue, CAST(0 AS DECIMAL(18,4))) AS actual_revenue
FROM clean_demand_actual a LEFT JOIN dim_product p ON p.matnr = a.material AND p.product_key <> -1 LEFT JOIN dim_customer c ON c.customer_id = a.market AND c.customer_key <> -1
),
latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
),
clean_demand_forecast AS (
SELECT material, market, period_date, CASE WHEN regexp_full_match(consensus_demand, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(consensus_demand AS DECIMAL(18,4)) END AS consensus_demand, CASE WHEN regexp_full_match(ibp_forecast, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ibp_forecast AS DECIMAL(18,4)) END AS ibp_forecast, CASE WHEN regexp_full_match(budget_volumes, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(budget_volumes AS DECIMAL(18,4)) END AS budget_volumes FROM latest_forecast
),
fact_demand_forecast AS (
SELECT COALESCE(CAST(year(f.period_date) * 10000 + month(f.period_date) * 100 + day(f.period_date) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(c.customer_key, -1) AS customer_key,
 COALESCE(f.consensus_demand, CAST(0 AS DECIMAL(18,4))) AS forecast_consensus, COALESCE(f.ibp_forecast, CAST(0 AS DECIMAL(18,4))) AS forecast_ibp, COALESCE(f.budget_volumes, CAST(0 AS DECIMAL(18,4))) AS forecast_budget
FROM clean_demand_forecast f LEFT JOIN dim_product p ON p.matnr = f.material AND p.product_key <> -1 LEFT JOIN dim_customer c ON c.customer_id = f.market AND c.customer_key <> -1
),
clean_po_item AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, lpad(trim(matnr, ' '), 18, '0') AS matnr, txz01, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, meins, CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END AS menge, CASE WHEN regexp_full_match(netpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netpr AS DECIMAL(18,4)) END AS netpr, CASE WHEN regexp_full_match(netwr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netwr AS DECIMAL(18,4)) END AS netwr, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' '), trim(ebelp, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, matnr ASC NULLS LAST, txz01 ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, meins ASC NULLS LAST, menge ASC NULLS LAST, netpr ASC NULLS LAST, netwr ASC NULLS LAST) AS rn_ FROM ekpo) WHERE rn_ = 1)
),
clean_po_header AS (
SELECT trim(ebeln, ' ') AS ebeln, bukrs, bsart, lpad(trim(lifnr, ' '), 10, '0') AS lifnr, trim(waers, ' ') AS waers, CASE WHEN regexp_full_match(aedat, '[0-9]{8}') THEN CAST(try_strptime(aedat, '%Y%m%d') AS DATE) END AS aedat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, bukrs ASC NULLS LAST, bsart ASC NULLS LAST, lifnr ASC NULLS LAST, waers ASC NULLS LAST, aedat ASC NULLS LAST) AS rn_ FROM ekko) WHERE rn_ = 1)
),
po_delivery_rollup AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, CAST(sum(CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END) AS DECIMAL(38,4)) AS delivered_qty, CAST(count(*) AS BIGINT) AS history_lines FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(gjahr, ' '), trim(belnr, ' '), trim(buzei, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, vgabe ASC NULLS LAST, gjahr ASC NULLS LAST, belnr ASC NULLS LAST, buzei ASC NULLS LAST, bwart ASC NULLS LAST, budat ASC NULLS LAST, menge ASC NULLS LAST, shkzg ASC NULLS LAST, cpudt ASC NULLS LAST, cputm ASC NULLS LAST) AS rn_ FROM ekbe) WHERE rn_ = 1) GROUP BY 1, 2
),
dim_supplier AS (
SELECT CAST(row_number() OVER (ORDER BY lifnr) AS BIGINT) AS supplier_key, lifnr AS supplier_id FROM (SELECT DISTINCT lifnr FROM clean_po_header WHERE lifnr IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
),
dim_location AS (
SELECT CAST(row_number() OVER (ORDER BY werks) AS BIGINT) AS location_key, werks AS plant_code FROM (SELECT DISTINCT werks FROM clean_material_plant WHERE werks IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
clean_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, CASE WHEN regexp_full_match(labst, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(labst AS DECIMAL(18,4)) END AS labst, CASE WHEN regexp_full_match(insme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(insme AS DECIMAL(18,4)) END AS insme, CASE WHEN regexp_full_match(speme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(speme AS DECIMAL(18,4)) END AS speme, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, labst ASC NULLS LAST, insme ASC NULLS LAST, speme ASC NULLS LAST) AS rn_ FROM mard) WHERE rn_ = 1)
),
dim_storage AS (
SELECT CAST(row_number() OVER (ORDER BY s.werks, s.lgort) AS BIGINT) AS storage_key, COALESCE(l.location_key, -1) AS location_key, s.werks AS plant_code, s.lgort AS storage_location_code
FROM (SELECT DISTINCT werks, lgort FROM clean_stock WHERE werks IS NOT NULL AND lgort IS NOT NULL) s LEFT JOIN dim_location l ON l.plant_code = s.werks AND l.location_key <> -1
UNION ALL SELECT -1, -1, 'UNKNOWN', 'UNKNOWN'
),
dim_currency AS (
SELECT CAST(row_number() OVER (ORDER BY waers) AS BIGINT) AS currency_key, waers AS currency_code FROM (SELECT DISTINCT waers FROM clean_po_header WHERE waers IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
uom_units AS (
SELECT meins FROM clean_material UNION ALL SELECT meins FROM clean_po_item
),
dim_uom AS (
SELECT CAST(row_number() OVER (ORDER BY meins) AS BIGINT) AS uom_key, meins AS uom_code FROM (SELECT DISTINCT meins FROM uom_units WHERE meins IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
fact_purchase_order AS (
SELECT i.ebeln, i.ebelp, COALESCE(CAST(year(h.aedat) * 10000 + month(h.aedat) * 100 + day(h.aedat) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(su.supplier_key, -1) AS supplier_key,
 COALESCE(l.location_key, -1) AS location_key, COALESCE(s.storage_key, -1) AS storage_key, COALESCE(c.currency_key, -1) AS currency_key, COALESCE(u.uom_key, -1) AS uom_key,
 COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) AS order_quantity, CAST(COALESCE(d.delivered_qty, 0) AS DECIMAL(38,4)) AS delivered_quantity,
 CAST(COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) - COALESCE(d.delivered_qty, 0) AS DECIMAL(38,4)) AS open_quantity,
 CAST(ROUND(CAST(COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) AS DECIMAL(38,4)) * COALESCE(i.netpr, CAST(0 AS DECIMAL(18,4))), 4) AS DECIMAL(38,4)) AS net_order_value
FROM clean_po_item i LEFT JOIN clean_po_header h ON h.ebeln = i.ebeln LEFT JOIN po_delivery_rollup d ON d.ebeln = i.ebeln AND d.ebelp = i.ebelp
LEFT JOIN dim_product p ON p.matnr = i.matnr AND p.product_key <> -1
LEFT JOIN dim_supplier su ON su.supplier_id = h.lifnr AND su.supplier_key <> -1
LEFT JOIN dim_location l ON l.plant_code = i.werks AND l.location_key <> -1
LEFT JOIN dim_storage s ON s.plant_code = i.werks AND s.storage_location_code = i.lgort AND s.storage_key <> -1
LEFT JOIN dim_currency c ON c.currency_code = h.waers AND c.currency_key <> -1
LEFT JOIN dim_uom u ON u.uom_code = i.meins AND u.uom_key <> -1
),
clean_inspection_lot AS (
SELECT trim(prueflos, ' ') AS prueflos, art, lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werk, ' ') AS werk, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(losmenge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(losmenge AS DECIMAL(18,4)) END AS losmenge, CASE WHEN regexp_full_match(lmengepr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengepr AS DECIMAL(18,4)) END AS lmengepr, CASE WHEN regexp_full_match(lmengeist, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengeist AS DECIMAL(18,4)) END AS lmengeist, CASE WHEN regexp_full_match(lmengesch, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengesch AS DECIMAL(18,4)) END AS lmengesch, CASE WHEN regexp_full_match(ersteldat, '[0-9]{8}') THEN CAST(try_strptime(ersteldat, '%Y%m%d') AS DATE) END AS ersteldat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(prueflos, ' ') ORDER BY ingestion_ts DESC, prueflos ASC NULLS LAST, art ASC NULLS LAST, matnr ASC NULLS LAST, werk ASC NULLS LAST, charg ASC NULLS LAST, losmenge ASC NULLS LAST, lmengepr ASC NULLS LAST, lmengeist ASC NULLS LAST, lmengesch ASC NULLS LAST, ersteldat ASC NULLS LAST) AS rn_ FROM qals) WHERE rn_ = 1)
),
clean_batch_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(clabs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(clabs AS DECIMAL(18,4)) END AS clabs, CASE WHEN regexp_full_match(cinsm, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cinsm AS DECIMAL(18,4)) END AS cinsm, CASE WHEN regexp_full_match(cspem, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cspem AS DECIMAL(18,4)) END AS cspem, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' '), trim(charg, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, charg ASC NULLS LAST, clabs ASC NULLS LAST, cinsm ASC NULLS LAST, cspem ASC NULLS LAST) AS rn_ FROM mchb) WHERE rn_ = 1)
),
dim_batch AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST, charg) AS BIGINT) AS batch_key, matnr, charg AS batch_code FROM (SELECT DISTINCT matnr, charg FROM clean_batch_stock WHERE charg IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN', 'NO_BATCH'
),
fact_batch_release_extern AS (
SELECT q.prueflos, COALESCE(CAST(year(q.ersteldat) * 10000 + month(q.ersteldat) * 100 + day(q.ersteldat) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(l.location_key, -1) AS location_key, COALESCE(b.batch_key, -1) AS batch_key,
 COALESCE(q.losmenge, CAST(0 AS DECIMAL(18,4))) AS inspection_lot_qty, COALESCE(q.lmengeist, CAST(0 AS DECIMAL(18,4))) AS inspected_qty, CAST(COALESCE(q.losmenge, CAST(0 AS DECIMAL(18,4))) - COALESCE(q.lmengeist, CAST(0 AS DECIMAL(18,4))) AS DECIMAL(19,4)) AS defective_qty
FROM clean_inspection_lot q LEFT JOIN dim_product p ON p.matnr = q.matnr AND p.product_key <> -1 LEFT JOIN dim_location l ON l.plant_code = q.werk AND l.location_key <> -1 LEFT JOIN dim_batch b ON b.matnr = q.matnr AND b.batch_code = q.charg AND b.batch_key <> -1
),
clean_valuation_typed AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(bwkey, ' ') AS bwkey, CASE WHEN regexp_full_match(stprs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stprs AS DECIMAL(18,4)) END AS stprs, CASE WHEN regexp_full_match(verpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(verpr AS DECIMAL(18,4)) END AS verpr, CASE WHEN regexp_full_match(peinh, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(peinh AS DECIMAL(18,4)) END AS peinh, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(bwkey, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, bwkey ASC NULLS LAST, stprs ASC NULLS LAST, verpr ASC NULLS LAST, peinh ASC NULLS LAST) AS rn_ FROM mbew) WHERE rn_ = 1)
),
clean_valuation AS (
SELECT matnr, bwkey, stprs, verpr, peinh, CAST(CASE WHEN peinh <> 0 THEN ROUND(CAST(stprs AS DECIMAL(38,10)) / CAST(peinh AS DECIMAL(38,10)), 6) END AS DECIMAL(38,6)) AS effective_unit_cost, ingestion_ts FROM clean_valuation_typed
),
fact_inventory AS (
SELECT CAST(20260715 AS INTEGER) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(l.location_key, -1) AS location_key, COALESCE(s.storage_key, -1) AS storage_key, COALESCE(b.batch_key, -1) AS batch_key,
 u AS unrestricted_qty, q AS quality_qty, bl AS blocked_qty, CAST(u + q AS DECIMAL(19,4)) AS available_stock_qty, CAST(u + q + bl AS DECIMAL(20,4)) AS total_stock_qty,
 CAST(COALESCE(ROUND(CAST(u + q + bl AS DECIMAL(20,4)) * v.effective_unit_cost, 4), 0) AS DECIMAL(38,4)) AS total_stock_value
FROM (SELECT matnr, werks, lgort, CAST(NULL AS VARCHAR) AS charg, COALESCE(labst, CAST(0 AS DECIMAL(18,4))) AS u, COALESCE(insme, CAST(0 AS DECIMAL(18,4))) AS q, COALESCE(speme, CAST(0 AS DECIMAL(18,4))) AS bl FROM clean_stock
      UNION ALL SELECT matnr, werks, lgort, charg, COALESCE(clabs, CAST(0 AS DECIMAL(18,4))), COALESCE(cinsm, CAST(0 AS DECIMAL(18,4))), COALESCE(cspem, CAST(0 AS DECIMAL(18,4))) FROM clean_batch_stock) x
LEFT JOIN clean_valuation v ON v.matnr = x.matnr AND v.bwkey = x.werks
LEFT JOIN dim_product p ON p.matnr = x.matnr AND p.product_key <> -1
LEFT JOIN dim_location l ON l.plant_code = x.werks AND l.location_key <> -1
LEFT JOIN dim_storage s ON s.plant_code = x.werks AND s.storage_location_code = x.lgort AND s.storage_key <> -1
LEFT JOIN dim_batch b ON b.matnr = x.matnr AND b.batch_code = x.charg AND b.batch_key <> -1
)
SELECT 'fact_demand_actual' AS fact_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, TRUE AS statistics_recorded FROM fact_demand_actual
UNION ALL SELECT 'fact_demand_forecast' AS fact_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, FALSE AS statistics_recorded FROM fact_demand_forecast
UNION ALL SELECT 'fact_purchase_order' AS fact_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, TRUE AS statistics_recorded FROM fact_purchase_order
UNION ALL SELECT 'fact_batch_release_extern' AS fact_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, TRUE AS statistics_recorded FROM fact_batch_release_extern
UNION ALL SELECT 'fact_inventory' AS fact_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, FALSE AS statistics_recorded FROM fact_inventory
