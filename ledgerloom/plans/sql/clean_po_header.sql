-- Reference result of the clean_po_header query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_po_header AS (
SELECT trim(ebeln, ' ') AS ebeln, bukrs, bsart, lpad(trim(lifnr, ' '), 10, '0') AS lifnr, trim(waers, ' ') AS waers, CASE WHEN regexp_full_match(aedat, '[0-9]{8}') THEN CAST(try_strptime(aedat, '%Y%m%d') AS DATE) END AS aedat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, bukrs ASC NULLS LAST, bsart ASC NULLS LAST, lifnr ASC NULLS LAST, waers ASC NULLS LAST, aedat ASC NULLS LAST) AS rn_ FROM ekko) WHERE rn_ = 1)
)
SELECT * FROM clean_po_header
