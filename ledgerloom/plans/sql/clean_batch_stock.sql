-- Reference result of the clean_batch_stock query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_batch_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(clabs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(clabs AS DECIMAL(18,4)) END AS clabs, CASE WHEN regexp_full_match(cinsm, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cinsm AS DECIMAL(18,4)) END AS cinsm, CASE WHEN regexp_full_match(cspem, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cspem AS DECIMAL(18,4)) END AS cspem, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' '), trim(charg, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, charg ASC NULLS LAST, clabs ASC NULLS LAST, cinsm ASC NULLS LAST, cspem ASC NULLS LAST) AS rn_ FROM mchb) WHERE rn_ = 1)
)
SELECT * FROM clean_batch_stock
