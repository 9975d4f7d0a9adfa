-- Reference result of the clean_demand_forecast query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
),
clean_demand_forecast AS (
SELECT material, market, period_date, CASE WHEN regexp_full_match(consensus_demand, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(consensus_demand AS DECIMAL(18,4)) END AS consensus_demand, CASE WHEN regexp_full_match(ibp_forecast, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ibp_forecast AS DECIMAL(18,4)) END AS ibp_forecast, CASE WHEN regexp_full_match(budget_volumes, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(budget_volumes AS DECIMAL(18,4)) END AS budget_volumes FROM latest_forecast
)
SELECT * FROM clean_demand_forecast
