-- Reference result of the dim_date query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH dim_date AS (
SELECT calendar_date, CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_key, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month_number, strftime(calendar_date, '%B') AS month_name, CAST(quarter(calendar_date) AS INTEGER) AS quarter, CAST(day(calendar_date) AS INTEGER) AS day_of_month, CAST(weekofyear(calendar_date) AS INTEGER) AS week_of_year, calendar_date = last_day(calendar_date) AS is_month_end FROM (SELECT CAST(range AS DATE) AS calendar_date FROM range(DATE '2015-01-01', DATE '2036-01-01', INTERVAL 1 DAY))
UNION ALL SELECT NULL, -1, NULL, NULL, 'UNKNOWN', NULL, NULL, NULL, FALSE
)
SELECT * FROM dim_date
