-- Reference result of the dim_storage query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, CASE WHEN regexp_full_match(labst, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(labst AS DECIMAL(18,4)) END AS labst, CASE WHEN regexp_full_match(insme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(insme AS DECIMAL(18,4)) END AS insme, CASE WHEN regexp_full_match(speme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(speme AS DECIMAL(18,4)) END AS speme, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, labst ASC NULLS LAST, insme ASC NULLS LAST, speme ASC NULLS LAST) AS rn_ FROM mard) WHERE rn_ = 1)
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
)
SELECT * FROM dim_storage
