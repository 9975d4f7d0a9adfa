-- Reference result of the receipt_invoice_balance query, in DuckDB SQL over the raw extracts
-- registered as views under their table names.
WITH clean_po_item AS (
SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp, lpad(trim(matnr, ' '), 18, '0') AS matnr, txz01, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, meins, CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END AS menge, CASE WHEN regexp_full_match(netpr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netpr AS DECIMAL(18,4)) END AS netpr, CASE WHEN regexp_full_match(netwr, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(netwr AS DECIMAL(18,4)) END AS netwr, ingestion_ts FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(ebeln, ' '), trim(ebelp, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, matnr ASC NULLS LAST, txz01 ASC NULLS LAST, werks ASC NULLS LAST, lgort ASC NULLS LAST, meins ASC NULLS LAST, menge ASC NULLS LAST, netpr ASC NULLS LAST, netwr ASC NULLS LAST) AS rn_ FROM ekpo) WHERE rn_ = 1)
)
SELECT i.ebeln, i.ebelp, CAST(COALESCE(i.menge, 0) AS DECIMAL(38,4)) AS ordered_qty,
 CAST(COALESCE(h.received, 0) AS DECIMAL(38,4)) AS received_qty, CAST(COALESCE(h.invoiced, 0) AS DECIMAL(38,4)) AS invoiced_qty,
 CAST(COALESCE(i.menge, 0) - COALESCE(h.received, 0) AS DECIMAL(38,4)) AS open_receipt_qty,
 CAST(COALESCE(h.received, 0) - COALESCE(h.invoiced, 0) AS DECIMAL(38,4)) AS uninvoiced_qty,
 CAST(COALESCE(h.receipt_lines, 0) AS BIGINT) AS receipt_lines, CAST(COALESCE(h.invoice_lines, 0) AS BIGINT) AS invoice_lines
FROM clean_po_item i LEFT JOIN (
 SELECT trim(ebeln, ' ') AS ebeln, trim(ebelp, ' ') AS ebelp,
  sum(CASE WHEN vgabe = '1' THEN CASE WHEN shkzg = 'H' THEN -(CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END) ELSE CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END END END) AS received,
  sum(CASE WHEN vgabe = '2' THEN CASE WHEN shkzg = 'H' THEN -(CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END) ELSE CASE WHEN regexp_full_match(menge, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(menge AS DECIMAL(18,4)) END END END) AS invoiced,
  count(*) FILTER (WHERE vgabe = '1') AS receipt_lines, count(*) FILTER (WHERE vgabe = '2') AS invoice_lines
 FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(gjahr, ' '), trim(belnr, ' '), trim(buzei, ' ') ORDER BY ingestion_ts DESC, ebeln ASC NULLS LAST, ebelp ASC NULLS LAST, vgabe ASC NULLS LAST, gjahr ASC NULLS LAST, belnr ASC NULLS LAST, buzei ASC NULLS LAST, bwart ASC NULLS LAST, budat ASC NULLS LAST, menge ASC NULLS LAST, shkzg ASC NULLS LAST, cpudt ASC NULLS LAST, cputm ASC NULLS LAST) AS rn_ FROM ekbe) WHERE rn_ = 1) GROUP BY 1, 2
) h ON h.ebeln = i.ebeln AND h.ebelp = i.ebelp
