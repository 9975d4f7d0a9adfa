-- Reference result of the clean_material_plant query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
)
SELECT * FROM clean_material_plant
