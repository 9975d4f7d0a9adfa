-- Reference result of the open_po_by_supplier_currency query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_po_item AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, lpad(trim(matnr, ' '), 18, '0') AS matnr, txz01, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, meins, CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END AS menge, CASE WHEN regexp_full_match(netpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netpr AS DECIMAL(18,4)) END AS netpr, CASE WHEN regexp_full_match(netwr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netwr AS DECIMAL(18,4)) END AS netwr, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' '), trim(ebelp, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, matnr ASC NULLS LAST, txz01 ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, meins ASC NULLS LAST, menge ASC NULLS LAST, netpr ASC NULLS LAST, netwr ASC NULLS LAST) AS rn_ FROM ekpo) WHERE rn_ = 1)
),
clean_po_header AS (
SELECT trim(ebeln, ' ') AS ebeln, bukrs, bsart, lpad(trim(lifnr, ' '), 10, '0') AS lifnr, trim(waers, ' ') AS waers, CASE WHEN regexp_full_match(aedat, '[0-9]{8}') THEN CAST(try_strptime(aedat, '%Y%m%d') AS DATE) END AS aedat, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, bukrs ASC NULLS LAST, bsart ASC NULLS LAST, lifnr ASC NULLS LAST, waers ASC NULLS LAST, aedat ASC NULLS LAST) AS rn_ FROM ekko) WHERE rn_ = 1)
),
po_delivery_rollup AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, CAST(sum(CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END) AS DECIMAL(38,4)) AS delivered_qty, CAST(count(*) AS BIGINT) AS history_lines FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(gjahr, ' '), trim(belnr, ' '), trim(buzei, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, vgabe ASC NULLS LAST, gjahr ASC NULLS LAST, belnr ASC NULLS LAST, buzei ASC NULLS LAST, bwart ASC NULLS LAST, budat ASC NULLS LAST, menge ASC NULLS LAST, shkzg ASC NULLS LAST, cpudt ASC NULLS LAST, cputm ASC NULLS LAST) AS rn_ FROM ekbe) WHERE rn_ = 1) GROUP BY 1, 2
),
clean_material AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, mtart, matkl, meins, CASE WHEN regexp_full_match(ersda, '[0-9]{8}') THEN CAST(try_strptime(ersda, '%Y%m%d') AS DATE) END AS ersda, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, mtart ASC NULLS LAST, matkl ASC NULLS LAST, meins ASC NULLS LAST, ersda ASC NULLS LAST) AS rn_ FROM mara) WHERE rn_ = 1)
),
dim_product AS (
SELECT CAST(row_number() OVER (ORDER BY matnr ASC NULLS LAST) AS BIGINT) AS product_key, matnr, mtart, matkl, meins, ersda, DATE '2026-07-15' AS effective_from_date, CAST(NULL AS DATE) AS effective_to_date, TRUE AS is_current_flag FROM clean_material
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, DATE '2026-07-15', NULL, TRUE
),
dim_supplier AS (
SELECT CAST(row_number() OVER (ORDER BY lifnr) AS BIGINT) AS supplier_key, lifnr AS supplier_id FROM (SELECT DISTINCT lifnr FROM clean_po_header WHERE lifnr IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
clean_material_plant AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, CASE WHEN regexp_full_match(trim(plifz, ' '), '[0-9]+') THEN TRY_CAST(trim(plifz, ' ') AS INTEGER) END AS plifz, CASE WHEN regexp_full_match(trim(webaz, ' '), '[0-9]+') THEN TRY_CAST(trim(webaz, ' ') AS INTEGER) END AS webaz, CASE WHEN regexp_full_match(eisbe, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(eisbe AS DECIMAL(18,4)) END AS eisbe, xchar, COALESCE(xchar = 'X', FALSE) AS batch_management_flag, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, plifz ASC NULLS LAST, webaz ASC NULLS LAST, eisbe ASC NULLS LAST, xchar ASC NULLS LAST) AS rn_ FROM marc) WHERE rn_ = 1)
),
dim_location AS (
SELECT CAST(row_number() OVER (ORDER BY werks) AS BIGINT) AS location_key, werks AS plant_code FROM (SELECT DISTINCT werks FROM clean_material_plant WHERE werks IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
clean_stock AS (
SELECT lpad(trim(matnr, ' '), 18, '0') AS matnr, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, CASE WHEN regexp_full_match(labst, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(labst AS DECIMAL(18,4)) END AS labst, CASE WHEN regexp_full_match(insme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(insme AS DECIMAL(18,4)) END AS insme, CASE WHEN regexp_full_match(speme, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(speme AS DECIMAL(18,4)) END AS speme, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lpad(trim(matnr, ' '), 18, '0'), trim(werks, ' '), trim(lgort, ' ') ORDER BY ingestion_ts DESC, matnr ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, labst ASC NULLS LAST, insme ASC NULLS LAST, speme ASC NULLS LAST) AS rn_ FROM mard) WHERE rn_ = 1)
),
dim_storage AS (
SELECT CAST(row_number() OVER (ORDER BY s.werks, s.lgort) AS BIGINT) AS storage_key, COALESCE(l.location_key, -1) AS location_key, s.werks AS plant_code, s.lgort AS storage_location_code
FROM (SELECT DISTINCT werks, lgort FROM clean_stock WHERE werks IS NOT NULL AND lgort IS NOT NULL) s LEFT JOIN dim_location l ON l.plant_code = s.werks AND l.location_key <> -1
UNION ALL SELECT -1, -1, 'UNKNOWN', 'UNKNOWN'
),
dim_currency AS (
SELECT CAST(row_number() OVER (ORDER BY waers) AS BIGINT) AS currency_key, waers AS currency_code FROM (SELECT DISTINCT waers FROM clean_po_header WHERE waers IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
uom_units AS (
SELECT meins FROM clean_material UNION ALL SELECT meins FROM clean_po_item
),
dim_uom AS (
SELECT CAST(row_number() OVER (ORDER BY meins) AS BIGINT) AS uom_key, meins AS uom_code FROM (SELECT DISTINCT meins FROM uom_units WHERE meins IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN'
),
fact_purchase_order AS (
SELECT i.ebeln, i.ebelp, COALESCE(CAST(year(h.aedat) * 10000 + month(h.aedat) * 100 + day(h.aedat) AS INTEGER), -1) AS date_key, COALESCE(p.product_key, -1) AS product_key, COALESCE(su.supplier_key, -1) AS supplier_key,
 COALESCE(l.location_key, -1) AS location_key, COALESCE(s.storage_key, -1) AS storage_key, COALESCE(c.currency_key, -1) AS currency_key, COALESCE(u.uom_key, -1) AS uom_key,
 COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) AS order_quantity, CAST(COALESCE(d.delivered_qty, 0) AS DECIMAL(38,4)) AS delivered_quantity,
 CAST(COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) - COALESCE(d.delivered_qty, 0) AS DECIMAL(38,4)) AS open_quantity,
 CAST(ROUND(CAST(COALESCE(i.menge, CAST(0 AS DECIMAL(18,4))) AS DECIMAL(38,4)) * COALESCE(i.netpr, CAST(0 AS DECIMAL(18,4))), 4) AS DECIMAL(38,4)) AS net_order_value
FROM clean_po_item i LEFT JOIN clean_po_header h ON h.ebeln = i.ebeln LEFT JOIN po_delivery_rollup d ON d.ebeln = i.ebeln AND d.ebelp = i.ebelp
LEFT JOIN dim_product p ON p.matnr = i.matnr AND p.product_key <> -1
LEFT JOIN dim_supplier su ON su.supplier_id = h.lifnr AND su.supplier_key <> -1
LEFT JOIN dim_location l ON l.plant_code = i.werks AND l.location_key <> -1
LEFT JOIN dim_storage s ON s.plant_code = i.werks AND s.storage_location_code = i.lgort AND s.storage_key <> -1
LEFT JOIN dim_currency c ON c.currency_code = h.waers AND c.currency_key <> -1
LEFT JOIN dim_uom u ON u.uom_code = i.meins AND u.uom_key <> -1
),
supplier_orders AS (
SELECT supplier_key, currency_key, count(*) AS items, count(*) FILTER (WHERE open_quantity > 0) AS open_items, sum(order_quantity) AS oq, sum(delivered_quantity) AS dq, sum(open_quantity) AS opq, sum(net_order_value) AS nov FROM fact_purchase_order GROUP BY ALL
)
SELECT COALESCE(s.supplier_id, 'UNKNOWN') AS supplier_id, COALESCE(c.currency_code, 'UNKNOWN') AS currency_code, CAST(items AS BIGINT) AS items, CAST(open_items AS BIGINT) AS open_items,
 CAST(oq AS DECIMAL(38,4)) AS ordered_qty, CAST(dq AS DECIMAL(38,4)) AS delivered_qty, CAST(opq AS DECIMAL(38,4)) AS open_qty, CAST(nov AS DECIMAL(38,4)) AS net_order_value
FROM supplier_orders o LEFT JOIN dim_supplier s ON s.supplier_key = o.supplier_key LEFT JOIN dim_currency c ON c.currency_key = o.currency_key
