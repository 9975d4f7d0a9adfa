-- Reference result of the cluster_table query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_demand_actual AS (
SELECT CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END AS period_date, lpad(trim(material, ' '), 18, '0') AS material, trim(market, ' ') AS market, period, CASE WHEN regexp_full_match(actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_qty AS DECIMAL(18,4)) END AS actual_qty, CASE WHEN regexp_full_match(net_actual_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_actual_qty AS DECIMAL(18,4)) END AS net_actual_qty, CASE WHEN regexp_full_match(actual_revenue, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(actual_revenue AS DECIMAL(18,4)) END AS actual_revenue, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) END, lpad(trim(material, ' '), 18, '0'), trim(market, ' ') ORDER BY ingestion_ts DESC, period ASC NULLS LAST, material ASC NULLS LAST, market ASC NULLS LAST, actual_qty ASC NULLS LAST, net_actual_qty ASC NULLS LAST, actual_revenue ASC NULLS LAST) AS rn_ FROM demand_actual) WHERE rn_ = 1)
),
clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
dim_product AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST) AS BIGINT) AS product_key, matnr, mtart, matkl, meins, ersda, DATE '2026-07-15' AS effective_from_date, CAST(NULL AS DATE) AS effective_to_date, TRUE AS is_current_flag FROM clean_material
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, DATE '2026-07-15', NULL, TRUE
),
dim_customer AS (
SELECT CAST(row_number() OVER (ORDER BY market) AS BIGINT) AS customer_key, market AS customer_id FROM (SELECT DISTINCT market FROM clean_demand_actual WHERE market IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
fact_demand_actual AS (
SELECT COALESCE(CAST(year(a.period_date) * 10000 + month(a.period_date) * 100 + day(a.period_date) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(c.customer_key, -1) AS customer_key,
 COALESCE(a.actual_qty, CAST(0 AS DECIMAL(18,4))) AS actual_quantity, COALESCE(a.net_actual_qty, CAST(0 AS DECIMAL(18,4))) AS net_actual_quantity, COALESCE(a.actual_revenue, CAST(0 AS DECIMAL(18,4))) AS actual_revenue
FROM clean_demand_actual a LEFT JOIN dim_product p ON p.matnr = a.material AND p.product_key <> -1 LEFT JOIN dim_customer c ON c.customer_id = a.market AND c.customer_key <> -1
)
SELECT * FROM fact_demand_actual
