-- Reference result of the actual_vs_forecast_trend query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_demand_actual AS (
SELECT CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date, lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market, period, CASE WHEN regexp_full_match(actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_qty AS DECIMAL(18,4)) END AS actual_qty, CASE WHEN regexp_full_match(net_actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_actual_qty AS DECIMAL(18,4)) END AS net_actual_qty, CASE WHEN regexp_full_match(actual_revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_revenue AS DECIMAL(18,4)) END AS actual_revenue, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END, lpad(trim(material, ' '), 18, '0'), trim(market, ' ') ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, actual_qty ASC NULLS LAST, net_actual_qty ASC NULLS LAST, actual_revenue ASC NULLS LAST) AS rn_ FROM demand_actual) WHERE rn_ = 1)
),
latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
),
clean_demand_forecast AS (
SELECT material, market, period_date, CASE WHEN regexp_full_match(consensus_demand, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(consensus_demand AS DECIMAL(18,4)) END AS consensus_demand, CASE WHEN regexp_full_match(ibp_forecast, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ibp_forecast AS DECIMAL(18,4)) END AS ibp_forecast, CASE WHEN regexp_full_match(budget_volumes, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(budget_volumes AS DECIMAL(18,4)) END AS budget_volumes FROM latest_forecast
),
cells AS (
SELECT period_date, material, market, sum(a) AS a, sum(c) AS c, sum(i) AS i, sum(b) AS b, max(in_a) AS in_a FROM (
 SELECT period_date, material, market, COALESCE(actual_qty, CAST(0 AS DECIMAL(18,4))) AS a, CAST(0 AS DECIMAL(18,4)) AS c, CAST(0 AS DECIMAL(18,4)) AS i, CAST(0 AS DECIMAL(18,4)) AS b, 1 AS in_a FROM clean_demand_actual WHERE period_date IS NOT NULL
 UNION ALL SELECT period_date, material, market, CAST(0 AS DECIMAL(18,4)), COALESCE(consensus_demand, CAST(0 AS DECIMAL(18,4))), COALESCE(ibp_forecast, CAST(0 AS DECIMAL(18,4))), COALESCE(budget_volumes, CAST(0 AS DECIMAL(18,4))), 0 FROM clean_demand_forecast WHERE period_date IS NOT NULL
) GROUP BY period_date, material, market
),
monthly AS (
SELECT period_date, CAST(sum(a) AS DECIMAL(38,4)) AS actual_total, CAST(sum(c) AS DECIMAL(38,4)) AS consensus_total, CAST(sum(i) AS DECIMAL(38,4)) AS ibp_total, CAST(sum(b) AS DECIMAL(38,4)) AS budget_total,
 CAST(sum(abs(a - c)) AS DECIMAL(38,4)) AS abs_error_consensus, CAST(sum(abs(a - i)) AS DECIMAL(38,4)) AS abs_error_ibp FROM cells GROUP BY period_date
)
SELECT period_date, actual_total, consensus_total, ibp_total, budget_total FROM monthly
