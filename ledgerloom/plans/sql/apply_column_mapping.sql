-- Reference result of the apply_column_mapping query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
SELECT period, material, market, actual_qty AS sales_history FROM demand_actual
