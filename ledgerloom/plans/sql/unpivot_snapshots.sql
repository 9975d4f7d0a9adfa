-- Reference result of the unpivot_snapshots query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
SELECT period, material, market, CAST(lag_months AS INTEGER) AS lag_months,
 CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN strftime(CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) - to_months(lag_months), '%Y%m') END AS snapshot_period, value
FROM (SELECT period, material, market, unnest(range(1, 13)) AS lag_months, unnest([fcst_snapshot_1, fcst_snapshot_2, fcst_snapshot_3, fcst_snapshot_4, fcst_snapshot_5, fcst_snapshot_6, fcst_snapshot_7, fcst_snapshot_8, fcst_snapshot_9, fcst_snapshot_10, fcst_snapshot_11, fcst_snapshot_12]) AS value FROM demand_forecast) WHERE value IS NOT NULL
