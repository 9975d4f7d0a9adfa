-- Reference result of the clean_po_item query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_po_item AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, lpad(trim(matnr, ' '), 18, '0') AS matnr, txz01, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, meins, CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END AS menge, CASE WHEN regexp_full_match(netpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netpr AS DECIMAL(18,4)) END AS netpr, CASE WHEN regexp_full_match(netwr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netwr AS DECIMAL(18,4)) END AS netwr, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' '), trim(ebelp, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, matnr ASC NULLS LAST, txz01 ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, meins ASC NULLS LAST, menge ASC NULLS LAST, netpr ASC NULLS LAST, netwr ASC NULLS LAST) AS rn_ FROM ekpo) WHERE rn_ = 1)
)
SELECT * FROM clean_po_item
