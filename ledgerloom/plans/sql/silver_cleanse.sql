-- Reference result of the silver_cleanse query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
),
clean_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, CASE WHEN regexp_full_match(labst, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(labst AS DECIMAL(18,4)) END AS labst, CASE WHEN regexp_full_match(insme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(insme AS DECIMAL(18,4)) END AS insme, CASE WHEN regexp_full_match(speme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(speme AS DECIMAL(18,4)) END AS speme, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, labst ASC NULLS LAST, insme ASC NULLS LAST, speme ASC NULLS LAST) AS rn_ FROM mard) WHERE rn_ = 1)
),
clean_batch_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(clabs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(clabs AS DECIMAL(18,4)) END AS clabs, CASE WHEN regexp_full_match(cinsm, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cinsm AS DECIMAL(18,4)) END AS cinsm, CASE WHEN regexp_full_match(cspem, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cspem AS DECIMAL(18,4)) END AS cspem, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' '), trim(charg, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, charg ASC NULLS LAST, clabs ASC NULLS LAST, cinsm ASC NULLS LAST, cspem ASC NULLS LAST) AS rn_ FROM mchb) WHERE rn_ = 1)
),
clean_valuation_typed AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(bwkey, ' ') AS bwkey, CASE WHEN regexp_full_match(stprs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stprs AS DECIMAL(18,4)) END AS stprs, CASE WHEN regexp_full_match(verpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(verpr AS DECIMAL(18,4)) END AS verpr, CASE WHEN regexp_full_match(peinh, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(peinh AS DECIMAL(18,4)) END AS peinh, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(bwkey, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, bwkey ASC NULLS LAST, stprs ASC NULLS LAST, verpr ASC NULLS LAST, peinh ASC NULLS LAST) AS rn_ FROM mbew) WHERE rn_ = 1)
),
clean_valuation AS (
SELECT matnr, bwkey, stprs, verpr, peinh, CAST(CASE WHEN peinh <> 0 THEN ROUND(CAST(stprs AS DECIMAL(38,10)) / CAST(peinh AS DECIMAL(38,10)), 6) END AS DECIMAL(38,6)) AS effective_unit_cost, ingestion_ts FROM clean_valuation_typed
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
clean_demand_actual AS (
SELECT CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date, lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market, period, CASE WHEN regexp_full_match(actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_qty AS DECIMAL(18,4)) END AS actual_qty, CASE WHEN regexp_full_match(net_actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_actual_qty AS DECIMAL(18,4)) END AS net_actual_qty, CASE WHEN regexp_full_match(actual_revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_revenue AS DECIMAL(18,4)) END AS actual_revenue, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END, lpad(trim(material, ' '), 18, '0'), trim(market, ' ') ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, actual_qty ASC NULLS LAST, net_actual_qty ASC NULLS LAST, actual_revenue ASC NULLS LAST) AS rn_ FROM demand_actual) WHERE rn_ = 1)
),
latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
),
clean_demand_forecast AS (
SELECT material, market, period_date, CASE WHEN regexp_full_match(consensus_demand, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(consensus_demand AS DECIMAL(18,4)) END AS consensus_demand, CASE WHEN regexp_full_match(ibp_forecast, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ibp_forecast AS DECIMAL(18,4)) END AS ibp_forecast, CASE WHEN regexp_full_match(budget_volumes, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(budget_volumes AS DECIMAL(18,4)) END AS budget_volumes FROM latest_forecast
),
clean_inspection_lot AS (
SELECT trim(prueflos, ' ') AS prueflos, art, lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werk, ' ') AS werk, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(losmenge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(losmenge AS DECIMAL(18,4)) END AS losmenge, CASE WHEN regexp_full_match(lmengepr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengepr AS DECIMAL(18,4)) END AS lmengepr, CASE WHEN regexp_full_match(lmengeist, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengeist AS DECIMAL(18,4)) END AS lmengeist, CASE WHEN regexp_full_match(lmengesch, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengesch AS DECIMAL(18,4)) END AS lmengesch, CASE WHEN regexp_full_match(ersteldat, '[0-9]{8}') THEN CAST(try_strptime(ersteldat, '%Y%m%d') AS DATE) END AS ersteldat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(prueflos, ' ') ORDER BY ingestion_ts DESC, prueflos ASC NULLS LAST, art ASC NULLS LAST, matnr ASC NULLS LAST, werk ASC NULLS LAST, charg ASC NULLS LAST, losmenge ASC NULLS LAST, lmengepr ASC NULLS LAST, lmengeist ASC NULLS LAST, lmengesch ASC NULLS LAST, ersteldat ASC NULLS LAST) AS rn_ FROM qals) WHERE rn_ = 1)
),
usage_decision_rollup AS (
SELECT trim(prueflos, ' ') AS prueflos, max(vcode) AS ud_code, max(CASE WHEN regexp_full_match(vdatum, '[0-9]{8}') THEN CAST(try_strptime(vdatum, '%Y%m%d') AS DATE) END) AS ud_date, CAST(count(DISTINCT (kzart, zaehler)) AS BIGINT) AS decision_count FROM qave GROUP BY 1
),
clean_forecast_snapshot AS (
SELECT material, market, target_date, CAST(target_date - to_months(lag_months) AS DATE) AS snapshot_date, CAST(lag_months AS INTEGER) AS lag_months, forecast_consensus FROM (SELECT material, market, period_date AS target_date, unnest(range(1, 13)) AS lag_months, unnest([CASE WHEN regexp_full_match(fcst_snapshot_1, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_1 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_2, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_2 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_3, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_3 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_4, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_4 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_5, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_5 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_6, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_6 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_7, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_7 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_8, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_8 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_9, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_9 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_10, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_10 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_11, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_11 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_12, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_12 AS DECIMAL(18,4)) END]) AS forecast_consensus FROM latest_forecast WHERE period_date IS NOT NULL) WHERE forecast_consensus IS NOT NULL
)
SELECT 'clean_material' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_material
UNION ALL SELECT 'clean_material_plant' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_material_plant
UNION ALL SELECT 'clean_stock' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_stock
UNION ALL SELECT 'clean_batch_stock' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_batch_stock
UNION ALL SELECT 'clean_valuation' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_valuation
UNION ALL SELECT 'clean_po_item' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_po_item
UNION ALL SELECT 'clean_po_header' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_po_header
UNION ALL SELECT 'po_delivery_rollup' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM po_delivery_rollup
UNION ALL SELECT 'clean_demand_actual' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_demand_actual
UNION ALL SELECT 'clean_demand_forecast' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_demand_forecast
UNION ALL SELECT 'clean_inspection_lot' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_inspection_lot
UNION ALL SELECT 'usage_decision_rollup' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM usage_decision_rollup
UNION ALL SELECT 'clean_forecast_snapshot' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean_forecast_snapshot
