-- Reference result of the po_delivery_rollup query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH po_delivery_rollup AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, CAST(sum(CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END) AS DECIMAL(38,4)) AS delivered_qty, CAST(count(*) AS BIGINT) AS history_lines FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(gjahr, ' '), trim(belnr, ' '), trim(buzei, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, vgabe ASC NULLS LAST, gjahr ASC NULLS LAST, belnr ASC NULLS LAST, buzei ASC NULLS LAST, bwart ASC NULLS LAST, budat ASC NULLS LAST, menge ASC NULLS LAST, shkzg ASC NULLS LAST, cpudt ASC NULLS LAST, cputm ASC NULLS LAST) AS rn_ FROM ekbe) WHERE rn_ = 1) GROUP BY 1, 2
)
SELECT * FROM po_delivery_rollup
