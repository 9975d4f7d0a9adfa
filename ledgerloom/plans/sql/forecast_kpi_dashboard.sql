-- Reference result of the forecast_kpi_dashboard query, in DuckDB SQL over the raw extracts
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
),
clean_forecast_snapshot AS (
SELECT material, market, target_date, CAST(target_date - to_months(lag_months) AS DATE) AS snapshot_date, CAST(lag_months AS INTEGER) AS lag_months, forecast_consensus FROM (SELECT material, market, period_date AS target_date, unnest(range(1, 13)) AS lag_months, unnest([CASE WHEN regexp_full_match(fcst_snapshot_1, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_1 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_2, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_2 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_3, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_3 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_4, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_4 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_5, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_5 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_6, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_6 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_7, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_7 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_8, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_8 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_9, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_9 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_10, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_10 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_11, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_11 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_12, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_12 AS DECIMAL(18,4)) END]) AS forecast_consensus FROM latest_forecast WHERE period_date IS NOT NULL) WHERE forecast_consensus IS NOT NULL
),
lag3_monthly AS (
SELECT period_date, CAST(sum(a) AS DECIMAL(38,4)) AS actual_total, CAST(sum(abs(a - f)) AS DECIMAL(38,4)) AS abs_error, CAST(sum(has) AS BIGINT) AS snapshot_cells FROM (
 SELECT period_date, material, market, sum(a) AS a, sum(f) AS f, max(has) AS has FROM (
  SELECT period_date, material, market, COALESCE(actual_qty, CAST(0 AS DECIMAL(18,4))) AS a, CAST(0 AS DECIMAL(18,4)) AS f, 0 AS has FROM clean_demand_actual WHERE period_date IS NOT NULL
  UNION ALL SELECT target_date, material, market, CAST(0 AS DECIMAL(18,4)), forecast_consensus, 1 FROM clean_forecast_snapshot WHERE lag_months = 3
 ) GROUP BY period_date, material, market
) GROUP BY period_date HAVING sum(has) > 0
),
lag6_monthly AS (
SELECT period_date, CAST(sum(a) AS DECIMAL(38,4)) AS actual_total, CAST(sum(abs(a - f)) AS DECIMAL(38,4)) AS abs_error, CAST(sum(has) AS BIGINT) AS snapshot_cells FROM (
 SELECT period_date, material, market, sum(a) AS a, sum(f) AS f, max(has) AS has FROM (
  SELECT period_date, material, market, COALESCE(actual_qty, CAST(0 AS DECIMAL(18,4))) AS a, CAST(0 AS DECIMAL(18,4)) AS f, 0 AS has FROM clean_demand_actual WHERE period_date IS NOT NULL
  UNION ALL SELECT target_date, material, market, CAST(0 AS DECIMAL(18,4)), forecast_consensus, 1 FROM clean_forecast_snapshot WHERE lag_months = 6
 ) GROUP BY period_date, material, market
) GROUP BY period_date HAVING sum(has) > 0
),
horizon AS (
SELECT max(period_date) AS last_month FROM clean_demand_actual
)
SELECT m.period_date, m.actual_total AS total_sales, CASE WHEN m.actual_total > 0 THEN greatest(0.0, 1.0 - CAST(m.abs_error_consensus AS DOUBLE) / CAST(m.actual_total AS DOUBLE)) END AS fca_consensus, CASE WHEN m.actual_total > 0 THEN greatest(0.0, 1.0 - CAST(m.abs_error_ibp AS DOUBLE) / CAST(m.actual_total AS DOUBLE)) END AS fca_ibp,
 CASE WHEN m.budget_total <> 0 THEN CAST(m.actual_total AS DOUBLE) / CAST(m.budget_total AS DOUBLE) END AS budget_attainment, CASE WHEN l3.actual_total > 0 THEN greatest(0.0, 1.0 - CAST(l3.abs_error AS DOUBLE) / CAST(l3.actual_total AS DOUBLE)) END AS fca_lag3, CASE WHEN l6.actual_total > 0 THEN greatest(0.0, 1.0 - CAST(l6.abs_error AS DOUBLE) / CAST(l6.actual_total AS DOUBLE)) END AS fca_lag6
FROM monthly m LEFT JOIN lag3_monthly l3 ON l3.period_date = m.period_date LEFT JOIN lag6_monthly l6 ON l6.period_date = m.period_date
UNION ALL
SELECT NULL, CAST(COALESCE(t.a, 0) AS DECIMAL(38,4)), CASE WHEN t.a > 0 THEN greatest(0.0, 1.0 - CAST(t.ec AS DOUBLE) / CAST(t.a AS DOUBLE)) END, CASE WHEN t.a > 0 THEN greatest(0.0, 1.0 - CAST(t.ei AS DOUBLE) / CAST(t.a AS DOUBLE)) END, CASE WHEN t.b <> 0 THEN CAST(t.a AS DOUBLE) / CAST(t.b AS DOUBLE) END, CASE WHEN (SELECT sum(actual_total) FROM lag3_monthly WHERE period_date <= (SELECT last_month FROM horizon)) > 0 THEN greatest(0.0, 1.0 - CAST((SELECT sum(abs_error) FROM lag3_monthly WHERE period_date <= (SELECT last_month FROM horizon)) AS DOUBLE) / CAST((SELECT sum(actual_total) FROM lag3_monthly WHERE period_date <= (SELECT last_month FROM horizon)) AS DOUBLE)) END,
 CASE WHEN (SELECT sum(actual_total) FROM lag6_monthly WHERE period_date <= (SELECT last_month FROM horizon)) > 0 THEN greatest(0.0, 1.0 - CAST((SELECT sum(abs_error) FROM lag6_monthly WHERE period_date <= (SELECT last_month FROM horizon)) AS DOUBLE) / CAST((SELECT sum(actual_total) FROM lag6_monthly WHERE period_date <= (SELECT last_month FROM horizon)) AS DOUBLE)) END
FROM (SELECT sum(actual_total) AS a, sum(abs_error_consensus) AS ec, sum(abs_error_ibp) AS ei, sum(budget_total) AS b FROM monthly WHERE period_date <= (SELECT last_month FROM horizon)) t
