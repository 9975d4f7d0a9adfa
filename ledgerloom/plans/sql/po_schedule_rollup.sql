-- Reference result of the po_schedule_rollup query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH lines AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END AS menge, CASE WHEN regexp_full_match(eindt, '[0-9]{8}') THEN CAST(try_strptime(eindt, '%Y%m%d') AS DATE) END AS eindt FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' '), trim(ebelp, ' '), trim(etenr, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, etenr ASC NULLS LAST, eindt ASC NULLS LAST, menge ASC NULLS LAST) AS rn_ FROM eket) WHERE rn_ = 1
)
SELECT ebeln, ebelp, CAST(sum(menge) AS DECIMAL(38,4)) AS scheduled_qty, max(eindt) AS next_schedule_date, count(*) AS schedule_lines FROM lines GROUP BY ebeln, ebelp
