-- Reference result of the clean_stock query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, CASE WHEN regexp_full_match(labst, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(labst AS DECIMAL(18,4)) END AS labst, CASE WHEN regexp_full_match(insme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(insme AS DECIMAL(18,4)) END AS insme, CASE WHEN regexp_full_match(speme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(speme AS DECIMAL(18,4)) END AS speme, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, labst ASC NULLS LAST, insme ASC NULLS LAST, speme ASC NULLS LAST) AS rn_ FROM mard) WHERE rn_ = 1)
)
SELECT * FROM clean_stock
