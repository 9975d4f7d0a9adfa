-- Reference result of the clean_inspection_lot query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_inspection_lot AS (
SELECT trim(prueflos, ' ') AS prueflos, art, lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werk, ' ') AS werk, trim(charg, ' ') AS charg, CASE WHEN regexp_full_match(losmenge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(losmenge AS DECIMAL(18,4)) END AS losmenge, CASE WHEN regexp_full_match(lmengepr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengepr AS DECIMAL(18,4)) END AS lmengepr, CASE WHEN regexp_full_match(lmengeist, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengeist AS DECIMAL(18,4)) END AS lmengeist, CASE WHEN regexp_full_match(lmengesch, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lmengesch AS DECIMAL(18,4)) END AS lmengesch, CASE WHEN regexp_full_match(ersteldat, '[0-9]{8}') THEN CAST(try_strptime(ersteldat, '%Y%m%d') AS DATE) END AS ersteldat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(prueflos, ' ') ORDER BY ingestion_ts DESC, prueflos ASC NULLS LAST, art ASC NULLS LAST, matnr ASC NULLS LAST, werk ASC NULLS LAST, charg ASC NULLS LAST, losmenge ASC NULLS LAST, lmengepr ASC NULLS LAST, lmengeist ASC NULLS LAST, lmengesch ASC NULLS LAST, ersteldat ASC NULLS LAST) AS rn_ FROM qals) WHERE rn_ = 1)
)
SELECT * FROM clean_inspection_lot
