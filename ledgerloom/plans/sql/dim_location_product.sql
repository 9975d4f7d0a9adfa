-- Reference result of the dim_location_product query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
),
dim_location AS (
SELECT CAST(row_number() OVER (ORDER BY werks) AS BIGINT) AS location_key, werks AS plant_code FROM (SELECT DISTINCT werks FROM clean_material_plant WHERE werks IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
dim_product AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST) AS BIGINT) AS product_key, matnr, mtart, matkl, meins, ersda, DATE '2026-07-15' AS effective_from_date, CAST(NULL AS DATE) AS effective_to_date, TRUE AS is_current_flag FROM clean_material
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, DATE '2026-07-15', NULL, TRUE
),
dim_location_product AS (
SELECT CAST(row_number() OVER (ORDER BY p.werks, p.matnr) AS BIGINT) AS location_product_key, COALESCE(l.location_key, -1) AS location_key, COALESCE(d.product_key, -1) AS product_key
FROM (SELECT DISTINCT werks, matnr FROM clean_material_plant WHERE werks IS NOT NULL AND matnr IS NOT NULL) p
LEFT JOIN dim_location l ON l.plant_code = p.werks AND l.location_key <> -1 LEFT JOIN dim_product d ON d.matnr = p.matnr AND d.product_key <> -1
UNION ALL SELECT -1, -1, -1
)
SELECT * FROM dim_location_product
