-- Reference result of the clean_valuation query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_valuation_typed AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(bwkey, ' ') AS bwkey, CASE WHEN regexp_full_match(stprs, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stprs AS DECIMAL(18,4)) END AS stprs, CASE WHEN regexp_full_match(verpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(verpr AS DECIMAL(18,4)) END AS verpr, CASE WHEN regexp_full_match(peinh, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(peinh AS DECIMAL(18,4)) END AS peinh, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(bwkey, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, bwkey ASC NULLS LAST, stprs ASC NULLS LAST, verpr ASC NULLS LAST, peinh ASC NULLS LAST) AS rn_ FROM mbew) WHERE rn_ = 1)
),
clean_valuation AS (
SELECT matnr, bwkey, stprs, verpr, peinh, CAST(CASE WHEN peinh <> 0 THEN ROUND(CAST(stprs AS DECIMAL(38,10)) / CAST(peinh AS DECIMAL(38,10)), 6) END AS DECIMAL(38,6)) AS effective_unit_cost, ingestion_ts FROM clean_valuation_typed
)
SELECT * FROM clean_valuation
