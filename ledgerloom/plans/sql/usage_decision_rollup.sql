-- Reference result of the usage_decision_rollup query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH usage_decision_rollup AS (
SELECT trim(prueflos, ' ') AS prueflos, max(vcode) AS ud_code, max(CASE WHEN regexp_full_match(vdatum, '[0-9]{8}') THEN CAST(try_strptime(vdatum, '%Y%m%d') AS DATE) END) AS ud_date, CAST(count(DISTINCT (kzart, zaehler)) AS BIGINT) AS decision_count FROM qave GROUP BY 1
)
SELECT * FROM usage_decision_rollup
