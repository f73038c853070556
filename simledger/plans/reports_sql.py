"""Reference SQL (DuckDB dialect) for the reports, invoice lists and SIM list reviews.

Each constant is a complete query over views named after the input tables, for as_of 2026-12-15.
"""

from simledger.plans import fleet_sql as fl
from simledger.plans import invoices_sql as inv

_COMMON = "month, product_imei, entity, product, state, tariff, rental, data, sms, total"

ITEMISED_ALL = f"""(
    SELECT 'WL' AS supplier, {_COMMON} FROM ({inv.ITEMISE_WL_SQL})
    UNION ALL SELECT 'Intelligent', {_COMMON} FROM ({inv.ITEMISE_INTELLIGENT_SQL})
    UNION ALL SELECT 'Aeris', {_COMMON} FROM ({inv.ITEMISE_AERIS_SQL})
    UNION ALL SELECT 'Eseye', {_COMMON} FROM ({inv.ITEMISE_ESEYE_SQL})
    UNION ALL SELECT 'Vodafone', {_COMMON} FROM ({inv.ITEMISE_VODAFONE_SQL})
)"""

_CURRENCY = ("CASE supplier WHEN 'WL' THEN 'GBP' WHEN 'Intelligent' THEN 'USD' WHEN 'Aeris' THEN 'GBP' "
             "WHEN 'Eseye' THEN 'USD' WHEN 'Vodafone' THEN 'GBP' END")

MONTHLY_COST_SUMMARY_SQL = f"""
SELECT entity, supplier, product, state, tariff, count(total) AS count,
       CAST(coalesce(sum(rental), 0) AS DECIMAL(18,6)) AS rental, CAST(coalesce(sum(sms), 0) AS DECIMAL(18,6)) AS sms,
       CAST(coalesce(sum(data), 0) AS DECIMAL(18,6)) AS data, CAST(coalesce(sum(total), 0) AS DECIMAL(18,6)) AS total,
       month, strftime(month, '%m-%Y') AS month_label, {_CURRENCY} AS currency
FROM {ITEMISED_ALL} AS i
WHERE entity IS NOT NULL AND product IS NOT NULL AND state IS NOT NULL AND tariff IS NOT NULL
GROUP BY supplier, month, entity, product, state, tariff"""

TARIFF_MONTH_COSTS_SQL = f"""
SELECT supplier, month, tariff, currency, CAST(sum(count) AS BIGINT) AS count,
       CAST(sum(rental) AS DECIMAL(18,6)) AS rental, CAST(sum(data) AS DECIMAL(18,6)) AS data,
       CAST(sum(sms) AS DECIMAL(18,6)) AS sms, CAST(sum(total) AS DECIMAL(18,6)) AS total
FROM ({MONTHLY_COST_SUMMARY_SQL}) GROUP BY supplier, month, tariff, currency"""

ENTITY_MONTH_COSTS_SQL = f"""
SELECT entity, month, currency, count(DISTINCT supplier) AS suppliers, CAST(sum(count) AS BIGINT) AS devices,
       CAST(sum(rental) AS DECIMAL(18,6)) AS rental, CAST(sum(data) AS DECIMAL(18,6)) AS data,
       CAST(sum(sms) AS DECIMAL(18,6)) AS sms, CAST(sum(total) AS DECIMAL(18,6)) AS total
FROM ({MONTHLY_COST_SUMMARY_SQL}) GROUP BY entity, month, currency"""

TOP_COST_ENTITIES_SQL = f"""
SELECT supplier, month, rank, entity, total FROM (
    SELECT supplier, month, entity, total,
           CAST(row_number() OVER (PARTITION BY supplier, month ORDER BY total DESC, entity) AS INTEGER) AS rank
    FROM (SELECT supplier, month, entity, CAST(sum(total) AS DECIMAL(18,6)) AS total
          FROM ({MONTHLY_COST_SUMMARY_SQL}) GROUP BY supplier, month, entity)
) WHERE rank <= 10"""

UNATTRIBUTED_CHARGES_SQL = f"""
SELECT supplier, month, entity, count(*) AS rows, CAST(coalesce(sum(total), 0) AS DECIMAL(18,6)) AS total
FROM {ITEMISED_ALL} AS i WHERE product_imei IS NULL GROUP BY supplier, month, entity"""

DEVICE_LIFETIME_COST_SQL = f"""
SELECT product_imei, supplier, {_CURRENCY} AS currency, count(DISTINCT month) AS months, min(month) AS first_month,
       max(month) AS last_month, CAST(coalesce(sum(total), 0) AS DECIMAL(18,6)) AS total
FROM {ITEMISED_ALL} AS i WHERE product_imei IS NOT NULL GROUP BY product_imei, supplier"""

SUMMARY_RECONCILIATION_SQL = f"""
WITH it AS (
    SELECT supplier, month, CAST(coalesce(sum(total), 0) AS DECIMAL(18,6)) AS itemised_total,
           count(*) FILTER (WHERE entity IS NULL OR product IS NULL OR state IS NULL OR tariff IS NULL) AS dropped_rows
    FROM {ITEMISED_ALL} AS i GROUP BY supplier, month
),
sm AS (SELECT supplier, month, sum(total) AS summary_total FROM ({MONTHLY_COST_SUMMARY_SQL}) GROUP BY supplier, month)
SELECT it.supplier, it.month, it.itemised_total,
       CAST(coalesce(sm.summary_total, 0) AS DECIMAL(18,6)) AS summary_total,
       CAST(it.itemised_total - coalesce(sm.summary_total, 0) AS DECIMAL(18,6)) AS dropped_total, it.dropped_rows
FROM it LEFT JOIN sm USING (supplier, month)"""

WL_UNKNOWN_CTNS_SQL = f"""WITH {inv.WL_LINES_CTE.strip()}, {inv.INVENTORY_CTE.strip()}
SELECT l.month, l.supplier, l.ctn, count(*) AS lines, CAST(coalesce(sum(l.nettotal), 0) AS DECIMAL(18,6)) AS nettotal
FROM wl_lines l
WHERE l.ctn IS NULL OR NOT EXISTS (SELECT 1 FROM inventory i WHERE i.list = l.supplier AND i.ctn = l.ctn)
GROUP BY l.month, l.supplier, l.ctn"""

INVOICE_TOTAL_MISMATCH_SQL = f"""WITH {inv.WL_LINES_CTE.strip()},
aeris AS ({inv.AERIS_BY_IMSI_SQL}),
both_ AS (
    SELECT supplier, month, ctn AS ref, file_path, line_no, nettotal AS billed,
           CAST(coalesce(rental, 0) + coalesce(gprs, 0) + coalesce(gprsroam, 0) + coalesce(sms, 0)
                + coalesce(smsroam, 0) AS DECIMAL(18,6)) AS parts
    FROM wl_lines
    UNION ALL
    SELECT 'Aeris', month, imsi, NULL, NULL, total,
           CAST(coalesce(rental, 0) + coalesce(data, 0) + coalesce(sms_mo, 0) + coalesce(sms_mt, 0) AS DECIMAL(18,6))
    FROM aeris
)
SELECT *, CAST(billed - parts AS DECIMAL(18,6)) AS difference FROM both_ WHERE billed IS NULL OR billed <> parts"""

_PATH = r"'(?:^|/)invoices/([^/]+)/csv/([0-9]{6})_invoice_([^/]+?)(?:-([0-9]+))?\.csv$'"

LANDED_INVOICE_FILES_SQL = f"""
SELECT file_path, regexp_extract(file_path, {_PATH}, 1) AS supplier,
       CAST(strptime(regexp_extract(file_path, {_PATH}, 2), '%Y%m') AS DATE) AS month,
       regexp_extract(file_path, {_PATH}, 4) <> '' AS continuation, count(*) AS lines
FROM invoice_lines
WHERE regexp_matches(file_path, {_PATH})
  AND regexp_extract(file_path, {_PATH}, 1) = regexp_extract(file_path, {_PATH}, 3)
  AND regexp_extract(file_path, {_PATH}, 1) IN ('WL', 'Intelligent', 'Aeris', 'Eseye', 'Vodafone')
GROUP BY file_path"""

INVOICE_CATALOG_NORMALISED_SQL = """
SELECT position, supplier, replace(invref, '/', '-') AS invref, replace(date, '-', '') AS date,
       CAST(date_trunc('month', CAST(date AS DATE)) - INTERVAL 1 MONTH AS DATE) AS month,
       strftime(CAST(date_trunc('month', CAST(date AS DATE)) - INTERVAL 1 MONTH AS DATE), '%Y%m') || '_invoice_'
           || supplier || '.csv' AS file_name
FROM invoice_catalog"""

INVOICE_INGEST_PLAN_SQL = f"""
WITH c AS ({INVOICE_CATALOG_NORMALISED_SQL}),
landed AS (SELECT DISTINCT supplier, month FROM ({LANDED_INVOICE_FILES_SQL})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY supplier, month ORDER BY position) AS rn FROM c)
SELECT supplier, month, invref, date,
       'invoices/' || supplier || '/csv/' || strftime(month, '%Y%m') || '_invoice_' || supplier || '.csv' AS file_path
FROM ranked r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.supplier = r.supplier AND l.month = r.month)"""

SUPERSEDED_INVOICES_SQL = f"""
WITH c AS ({INVOICE_CATALOG_NORMALISED_SQL}),
chosen AS (SELECT supplier, month, arg_min(invref, position) AS chosen_invref FROM c GROUP BY supplier, month)
SELECT c.position, c.supplier, c.month, c.invref, ch.chosen_invref
FROM c JOIN chosen ch USING (supplier, month) WHERE c.invref <> ch.chosen_invref"""

PENDING_REPORTS_SQL = f"""
SELECT DISTINCT supplier, month FROM ({LANDED_INVOICE_FILES_SQL})
WHERE month BETWEEN DATE '2014-01-01' AND DATE '2026-11-01'"""

MISSING_INVOICE_MONTHS_SQL = f"""
WITH landed AS (SELECT DISTINCT supplier, month FROM ({LANDED_INVOICE_FILES_SQL})),
starts AS (SELECT supplier, min(month) AS start FROM landed GROUP BY supplier),
expected AS (
    SELECT supplier, CAST(m AS DATE) AS month
    FROM starts, generate_series(CAST(start AS TIMESTAMP), TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) AS g(m)
),
c AS ({INVOICE_CATALOG_NORMALISED_SQL})
SELECT e.supplier, e.month,
       EXISTS (SELECT 1 FROM c WHERE c.supplier = e.supplier AND c.month = e.month) AS listed
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.supplier = e.supplier AND l.month = e.month)"""

DUPLICATE_INVOICE_LINES_SQL = f"""
WITH f AS ({LANDED_INVOICE_FILES_SQL}),
d AS (
    SELECT f.supplier, f.month,
           CASE WHEN f.supplier IN ('WL', 'Intelligent')
                THEN regexp_replace(l.line, '^("(?:[^"]|"")*"|[^,]*),', '') ELSE l.line END AS line
    FROM invoice_lines l JOIN f USING (file_path)
    WHERE l.line_no > CASE WHEN f.supplier = 'Eseye' THEN 2 ELSE 1 END
)
SELECT supplier, month, line, count(*) AS copies FROM d GROUP BY supplier, month, line HAVING count(*) >= 2"""

SIM_LIST_ROWS_SQL = """
SELECT page_id, CAST(pos - 1 AS BIGINT) AS pos, fetched_at, s.iccid, s.id, s.imsi, s.msisdn, s.status, s.workflow_status
FROM (SELECT page_id, fetched_at, UNNEST(sims) AS s, generate_subscripts(sims, 1) AS pos
      FROM sim_pages WHERE supplier = 'WL')
WHERE s IS NOT NULL"""

ESEYE_SIM_LIST_SQL = """
SELECT s.iccid, s.id, s.imsi, s.msisdn, s.status, s.workflow_status, count(DISTINCT page_id) AS pages
FROM (SELECT page_id, UNNEST(sims) AS s FROM sim_pages WHERE supplier = 'Eseye') WHERE s IS NOT NULL
GROUP BY ALL"""

SIMS_NOT_FITTED_SQL = f"""WITH {inv.INVENTORY_CTE.strip()}
SELECT DISTINCT list, iccid, tariff, status FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.iccid IS NOT NULL AND d.iccid = i.iccid)"""

ESEYE_USAGE_PIVOT_SQL = f"""WITH {inv.ESEYE_CTE.strip()}
SELECT month, iccid,
       sum(CASE WHEN item_ref = 'Service' THEN quantity END) AS service_quantity,
       sum(CASE WHEN item_ref = 'Service' THEN rate END) AS service_rate,
       sum(CASE WHEN item_ref = 'Data' THEN quantity END) AS data_quantity,
       sum(CASE WHEN item_ref = 'Data' THEN rate END) AS data_rate,
       sum(CASE WHEN item_ref IN ('SMS', 'APISMSMT') THEN quantity END) AS sms_quantity,
       sum(CASE WHEN item_ref IN ('SMS', 'APISMSMT') THEN rate END) AS sms_rate
FROM eseye_by_item WHERE item_ref IN ('Service', 'Data', 'SMS', 'APISMSMT') GROUP BY month, iccid"""

ATTRIBUTION_RECONCILIATION_SQL = f"""
WITH it AS (
    SELECT supplier, month, CAST(coalesce(sum(total), 0) AS DECIMAL(18,6)) AS itemised_total
    FROM {ITEMISED_ALL} AS i GROUP BY supplier, month
),
billed AS (
    SELECT supplier, month, nettotal AS total FROM ({inv.PARSE_WL_INVOICES_SQL})
    UNION ALL SELECT 'Aeris', month, total FROM ({inv.AERIS_BY_IMSI_SQL})
    UNION ALL SELECT 'Eseye', month, total FROM ({inv.ESEYE_CHARGE_PIVOT_SQL})
    UNION ALL SELECT 'Vodafone', month, total FROM ({inv.VODAFONE_CHARGE_PIVOT_SQL})
),
b AS (SELECT supplier, month, sum(total) AS billed_total FROM billed GROUP BY supplier, month)
SELECT supplier, month, {_CURRENCY} AS currency,
       CAST(coalesce(b.billed_total, 0) AS DECIMAL(18,6)) AS billed_total, it.itemised_total,
       CAST(it.itemised_total - coalesce(b.billed_total, 0) AS DECIMAL(18,6)) AS extra_total
FROM it LEFT JOIN b USING (supplier, month)"""

UNBILLED_OWNED_DEVICES_SQL = f"""
WITH snap AS ({fl.DEVICE_MONTH_SNAPSHOT_SQL}), landed AS ({LANDED_INVOICE_FILES_SQL}), it AS {ITEMISED_ALL}
SELECT s.month, s.product_imei, s.entity, s.sim, s.imsi, s.iccid FROM snap s
WHERE s.state = 'Active' AND s.sim IS NOT NULL
  AND EXISTS (SELECT 1 FROM landed l WHERE l.supplier = s.sim AND l.month = s.month)
  AND NOT EXISTS (SELECT 1 FROM it i WHERE i.supplier = s.sim AND i.month = s.month AND i.product_imei = s.product_imei)"""

STAGE_COUNTS_SQL = f"""WITH {fl.SNAPSHOT_CTE.strip()}, {inv.INVENTORY_CTE.strip()}
SELECT 'devices' AS stage, CAST(NULL AS DATE) AS month, count(*) AS rows FROM devices
UNION ALL SELECT 'snapshot', month, count(*) FROM snapshot GROUP BY month
UNION ALL SELECT 'eligible_states', m.month, count(s.product_imei)
          FROM months m LEFT JOIN device_states s ON s.created_at < m.month_end GROUP BY m.month
UNION ALL SELECT 'sim_list_' || lower(list), NULL, count(*) FROM inventory GROUP BY list"""

IDLE_SIM_COSTS_SQL = f"""
WITH billed AS (
    SELECT supplier, month, ctn AS ref, coalesce(gprs_usage, 0) = 0 AND coalesce(sms_usage, 0) = 0 AS idle, nettotal AS cost
    FROM ({inv.PARSE_WL_INVOICES_SQL})
    UNION ALL SELECT 'Aeris', month, imsi, pkt_kb = 0 AND sms_mo_msgs = 0 AND sms_mt_msgs = 0, total FROM ({inv.AERIS_BY_IMSI_SQL})
    UNION ALL SELECT 'Eseye', month, iccid, item_ref IN ('Service', 'Activation'), amount FROM ({inv.ESEYE_BY_ITEM_SQL})
    UNION ALL SELECT 'Vodafone', month, imsi, usage_type_desc IN ('Recurring Charge', 'Non Recurring Charge'), net_charge
    FROM ({inv.VODAFONE_BY_USAGE_SQL})
),
months AS (SELECT supplier, ref, month, bool_and(idle) AS idle, sum(cost) AS cost FROM billed WHERE ref IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT * FROM months m WHERE NOT EXISTS (
        SELECT 1 FROM months n WHERE n.supplier = m.supplier AND n.ref = m.ref AND n.month >= m.month AND NOT n.idle)
),
latest AS (SELECT supplier, max(month) AS month FROM ({LANDED_INVOICE_FILES_SQL}) GROUP BY supplier)
SELECT r.supplier, r.ref, min(r.month) AS idle_since, count(*) AS months, CAST(sum(r.cost) AS DECIMAL(18,6)) AS cost,
       {_CURRENCY.replace("CASE supplier", "CASE r.supplier")} AS currency
FROM runs r JOIN latest l ON l.supplier = r.supplier
GROUP BY r.supplier, r.ref, l.month HAVING max(r.month) = l.month AND count(*) >= 2 AND sum(r.cost) <> 0"""

INACTIVE_DEVICE_COSTS_SQL = f"""
WITH items AS (
    SELECT supplier, month, product_imei, min(entity) AS entity, min(state) AS state, CAST(sum(total) AS DECIMAL(18,6)) AS total
    FROM {ITEMISED_ALL} AS i WHERE product_imei IS NOT NULL GROUP BY supplier, month, product_imei HAVING sum(total) > 0
),
instants AS (SELECT DISTINCT product_imei, created_at AS since FROM device_states WHERE created_at IS NOT NULL),
spans AS (
    SELECT t.product_imei, t.since, lead(t.since) OVER (PARTITION BY t.product_imei ORDER BY t.since) AS until,
           (SELECT arg_max_null(s.current_state_type, s.state_id) FROM device_states s
            WHERE s.product_imei = t.product_imei AND s.created_at <= t.since) AS type
    FROM instants t
),
active AS (SELECT * FROM spans WHERE type IN (SELECT state_type_id FROM state_types WHERE name = 'Active'))
SELECT i.supplier, i.month, i.product_imei, i.entity, i.state,
       (SELECT max(a.until) FROM active a WHERE a.product_imei = i.product_imei AND a.until < i.month) AS active_until, i.total,
       {_CURRENCY.replace("CASE supplier", "CASE i.supplier")} AS currency
FROM items i
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.product_imei = i.product_imei AND a.since < i.month + INTERVAL 1 MONTH
                  AND (a.until IS NULL OR a.until >= i.month))"""
