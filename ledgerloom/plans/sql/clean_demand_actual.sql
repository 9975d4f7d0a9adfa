-- Reference result of the clean_demand_actual query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_demand_actual AS (
SELECT CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date, lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market, period, CASE WHEN regexp_full_match(actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_qty AS DECIMAL(18,4)) END AS actual_qty, CASE WHEN regexp_full_match(net_actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_actual_qty AS DECIMAL(18,4)) END AS net_actual_qty, CASE WHEN regexp_full_match(actual_revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_revenue AS DECIMAL(18,4)) END AS actual_revenue, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END, lpad(trim(material, ' '), 18, '0'), trim(market, ' ') ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, actual_qty ASC NULLS LAST, net_actual_qty ASC NULLS LAST, actual_revenue ASC NULLS LAST) AS rn_ FROM demand_actual) WHERE rn_ = 1)
)
SELECT * FROM clean_demand_actual
