-- Reference result of the clean_forecast_snapshot query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
),
clean_forecast_snapshot AS (
SELECT material, market, target_date, CAST(target_date - to_months(lag_months) AS DATE) AS snapshot_date, CAST(lag_months AS INTEGER) AS lag_months, forecast_consensus FROM (SELECT material, market, period_date AS target_date, unnest(range(1, 13)) AS lag_months, unnest([CASE WHEN regexp_full_match(fcst_snapshot_1, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_1 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_2, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_2 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_3, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_3 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_4, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_4 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_5, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_5 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_6, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_6 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_7, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_7 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_8, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_8 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_9, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_9 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_10, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_10 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_11, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_11 AS DECIMAL(18,4)) END, CASE WHEN regexp_full_match(fcst_snapshot_12, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_12 AS DECIMAL(18,4)) END]) AS forecast_consensus FROM latest_forecast WHERE period_date IS NOT NULL) WHERE forecast_consensus IS NOT NULL
)
SELECT * FROM clean_forecast_snapshot
