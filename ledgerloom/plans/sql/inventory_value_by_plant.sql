-- Reference result of the inventory_value_by_plant query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_stock AS (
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
clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
dim_product AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST) AS BIGINT) AS product_key, matnr, mtart, matkl, meins, ersda, DATE '2026-07-15' AS effective_from_date, CAST(NULL AS DATE) AS effective_to_date, TRUE AS is_current_flag FROM clean_material
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, DATE '2026-07-15', NULL, TRUE
),
clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
),
dim_location AS (
SELECT CAST(row_number() OVER (ORDER BY werks) AS BIGINT) AS location_key, werks AS plant_code FROM (SELECT DISTINCT werks FROM clean_material_plant WHERE werks IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
dim_storage AS (
SELECT CAST(row_number() OVER (ORDER BY s.werks, s.lgort) AS BIGINT) AS storage_key, COALESCE(l.location_key, -1) AS location_key, s.werks AS plant_code, s.lgort AS storage_location_code
FROM (SELECT DISTINCT werks, lgort FROM clean_stock WHERE werks IS NOT NULL AND lgort IS NOT NULL) s LEFT JOIN dim_location l ON l.plant_code = s.werks AND l.location_key <> -1
UNION ALL SELECT -1, -1, 'UNKNOWN', 'UNKNOWN'
),
dim_batch AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST, charg) AS BIGINT) AS batch_key, matnr, charg AS batch_code FROM (SELECT DISTINCT matnr, charg FROM clean_batch_stock WHERE charg IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN', 'NO_BATCH'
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
SELECT COALESCE(l.plant_code, 'UNKNOWN') AS plant_code, p.mtart, CAST(count(*) AS BIGINT) AS stock_rows, CAST(sum(f.total_stock_qty) AS DECIMAL(38,4)) AS total_stock_qty,
 CAST(sum(f.available_stock_qty) AS DECIMAL(38,4)) AS available_stock_qty, CAST(sum(f.total_stock_value) AS DECIMAL(38,4)) AS total_stock_value,
 CAST(count(*) FILTER (WHERE f.total_stock_qty <> 0 AND f.total_stock_value = 0) AS BIGINT) AS unpriced_rows
FROM fact_inventory f LEFT JOIN dim_location l ON l.location_key = f.location_key LEFT JOIN dim_product p ON p.product_key = f.product_key GROUP BY 1, 2
