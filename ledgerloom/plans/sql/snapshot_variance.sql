-- Reference result of the snapshot_variance query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH latest_forecast AS (
SELECT * REPLACE (lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(material, ' '), 18, '0'), trim(market, ' '), CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, consensus_demand ASC NULLS LAST, ibp_forecast ASC NULLS LAST, budget_volumes ASC NULLS LAST, statistical_forecast ASC NULLS LAST, fcst_snapshot_1 ASC NULLS LAST, fcst_snapshot_2 ASC NULLS LAST, fcst_snapshot_3 ASC NULLS LAST, fcst_snapshot_4 ASC NULLS LAST, fcst_snapshot_5 ASC NULLS LAST, fcst_snapshot_6 ASC NULLS LAST, fcst_snapshot_7 ASC NULLS LAST, fcst_snapshot_8 ASC NULLS LAST, fcst_snapshot_9 ASC NULLS LAST, fcst_snapshot_10 ASC NULLS LAST, fcst_snapshot_11 ASC NULLS LAST, fcst_snapshot_12 ASC NULLS LAST) AS rn_ FROM demand_forecast) WHERE rn_ = 1)
)
SELECT material, market, period_date, CAST(c_ - s1 AS DECIMAL(19,4)) AS fcst_variance_snapshot_1, CAST(c_ - s2 AS DECIMAL(19,4)) AS fcst_variance_snapshot_2, CAST(c_ - s3 AS DECIMAL(19,4)) AS fcst_variance_snapshot_3, CASE WHEN s1 <> 0 THEN CAST(c_ - s1 AS DOUBLE) / CAST(s1 AS DOUBLE) END AS fcst_variance_perc_snapshot_1, CASE WHEN s2 <> 0 THEN CAST(c_ - s2 AS DOUBLE) / CAST(s2 AS DOUBLE) END AS fcst_variance_perc_snapshot_2, CASE WHEN s3 <> 0 THEN CAST(c_ - s3 AS DOUBLE) / CAST(s3 AS DOUBLE) END AS fcst_variance_perc_snapshot_3 FROM (SELECT material, market, period_date, CASE WHEN regexp_full_match(consensus_demand, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(consensus_demand AS DECIMAL(18,4)) END AS c_, CASE WHEN regexp_full_match(fcst_snapshot_1, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_1 AS DECIMAL(18,4)) END AS s1, CASE WHEN regexp_full_match(fcst_snapshot_2, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_2 AS DECIMAL(18,4)) END AS s2, CASE WHEN regexp_full_match(fcst_snapshot_3, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fcst_snapshot_3 AS DECIMAL(18,4)) END AS s3 FROM latest_forecast WHERE period_date IS NOT NULL)
