"""Reference SQL (DuckDB dialect) for the invoice, SIM inventory and report pipelines.

Each constant is a complete query over views named after the input tables, for as_of 2026-12-15.
Lines are split into CSV fields with the same field rule as the library (comma separated, quoted
only when a field starts with a quote, inner quotes doubled) and bound to columns by header name.
"""

from simledger.plans.fleet_sql import SNAPSHOT_CTE

LINES_CTE = r"""
tagged AS (
    SELECT file_path, line_no, line,
           regexp_extract(file_path, '^invoices/([^/]+)/csv/([0-9]{6})_invoice_([^/]+?)(?:-([0-9]+))?\.csv$', 1) AS folder,
           regexp_extract(file_path, '^invoices/([^/]+)/csv/([0-9]{6})_invoice_([^/]+?)(?:-([0-9]+))?\.csv$', 2) AS yyyymm,
           regexp_extract(file_path, '^invoices/([^/]+)/csv/([0-9]{6})_invoice_([^/]+?)(?:-([0-9]+))?\.csv$', 3) AS named,
           regexp_extract(file_path, '^invoices/([^/]+)/csv/([0-9]{6})_invoice_([^/]+?)(?:-([0-9]+))?\.csv$', 4) AS suffix
    FROM invoice_lines
),
split AS (
    SELECT file_path, line_no, line, folder AS supplier,
           CAST(strptime(yyyymm, '%Y%m') AS DATE) AS month,
           CASE WHEN suffix = '' THEN 0 ELSE CAST(suffix AS BIGINT) + 1 END AS file_rank,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM tagged
    WHERE folder = named AND folder IN ('WL', 'Intelligent', 'Aeris', 'Eseye', 'Vodafone')
),
fields AS (
    SELECT *,
           list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         ELSE x END) AS f,
           (list_sum(list_transform(raw, lambda x: length(x) + 1)) = length(line) + 1
            AND list_bool_and(list_transform(raw, lambda x: NOT starts_with(x, '"') OR regexp_full_match(x, '"(?:[^"]|"")*"')))
           ) AS well_formed
    FROM split
),
headers AS (
    SELECT file_path, f AS h FROM fields
    WHERE well_formed AND line_no = CASE WHEN supplier = 'Eseye' THEN 2 ELSE 1 END
),
data AS (
    SELECT d.*, h.h
    FROM fields d JOIN headers h USING (file_path)
    WHERE d.line_no > CASE WHEN d.supplier = 'Eseye' THEN 2 ELSE 1 END AND d.well_formed
      AND (len(d.f) = len(h.h) OR (d.supplier = 'Eseye' AND len(d.f) = len(h.h) + 1 AND d.f[-1] = ''))
)"""


def _v(name: str) -> str:
    return f"nullif(f[list_position(h, '{name}')], '')"


def _m(name: str) -> str:
    return f"TRY_CAST({_v(name)} AS DECIMAL(18,6))"


def _w(name: str) -> str:
    return f"TRY_CAST({_v(name)} AS BIGINT)"


def _ok(*names: str) -> str:
    return " AND ".join(f"({_v(n)} IS NULL OR TRY_CAST({_v(n)} AS {t}) IS NOT NULL)" for n, t in names)


_WL_MONEY = ["rental", "gprs", "gprs_usage", "gprsroam", "sms", "smsroam", "nettotal"]
WL_LINES_CTE = f"""{LINES_CTE},
wl_lines AS (
    SELECT supplier, month, file_path, line_no, file_rank, {_v('ctn')} AS ctn,
           {', '.join(f"{_m(c)} AS {c}" for c in _WL_MONEY)}, {_w('sms_usage')} AS sms_usage
    FROM data
    WHERE supplier IN ('WL', 'Intelligent')
      AND {_ok(*[(c, 'DECIMAL(18,6)') for c in _WL_MONEY], ('sms_usage', 'BIGINT'))}
)"""

_AERIS_TEXT = {"imsi": "IMSI", "iccid": "ICCID", "rate_plan_name": "RATE PLAN NAME", "home_zone": "HOME ZONE",
               "zone_name": "ZONE_NAME", "pool_name": "POOL NAME", "bill_status": "BILL STATUS"}
_AERIS_MONEY = {"total_device_charges": "TOTAL DEVICE CHARGES", "total_monthly_charges": "TOTAL MONTHLY CHARGES",
                "bill_total_traffic_charges": "BILL TOTAL TRAFFIC CHARGES",
                "bill_sms_mt_traffic_charges": "BILL SMS MT TRAFFIC CHARGES",
                "bill_sms_mo_traffic_charges": "BILL SMS MO TRAFFIC CHARGES", "bill_pkt_kb": "BILL PKT KB"}
_AERIS_WHOLE = {"bill_sms_mt_msgs": "BILL SMS MT MSGS", "bill_sms_mo_msgs": "BILL SMS MO MSGS"}
AERIS_CTE = f"""{LINES_CTE},
aeris_lines AS (
    SELECT month, file_path, line_no, file_rank,
           {', '.join(f"{_v(h)} AS {c}" for c, h in _AERIS_TEXT.items())},
           {', '.join(f"{_m(h)} AS {c}" for c, h in _AERIS_MONEY.items())},
           {', '.join(f"{_w(h)} AS {c}" for c, h in _AERIS_WHOLE.items())}
    FROM data
    WHERE supplier = 'Aeris'
      AND {_ok(*[(h, 'DECIMAL(18,6)') for h in _AERIS_MONEY.values()], *[(h, 'BIGINT') for h in _AERIS_WHOLE.values()])}
),
aeris_billable AS (
    SELECT month, file_path, line_no, file_rank,
           trim(trim(imsi, '='), '"') AS imsi,
           nullif(regexp_extract(iccid, '([0-9]+)', 1), '') AS iccid,
           trim(trim(rate_plan_name, '='), '"') AS tariff,
           home_zone, zone_name, trim(trim(pool_name, '='), '"') AS pool_name, bill_status,
           total_device_charges, total_monthly_charges, bill_total_traffic_charges, bill_sms_mt_msgs,
           bill_sms_mo_msgs, bill_sms_mt_traffic_charges, bill_sms_mo_traffic_charges, bill_pkt_kb
    FROM aeris_lines
    WHERE (bill_status IS NULL OR bill_status <> 'PROV')
      AND (rate_plan_name IS NULL OR rate_plan_name NOT IN ('90DAYSTRIAL_GLOBAL', '90DAYSTRIAL_GLOBAL_10MB'))
),
aeris_by_imsi AS (
    SELECT month, imsi,
           {', '.join(f"arg_min({c}, file_rank * 10000000000 + line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                      for c in ['iccid', 'tariff', 'home_zone', 'zone_name', 'pool_name', 'bill_status'])},
           CAST(coalesce(sum(total_device_charges), 0) AS DECIMAL(18,6)) AS total,
           CAST(coalesce(sum(total_monthly_charges), 0) AS DECIMAL(18,6)) AS rental,
           CAST(coalesce(sum(bill_total_traffic_charges), 0) AS DECIMAL(18,6)) AS data,
           CAST(coalesce(sum(bill_sms_mo_traffic_charges), 0) AS DECIMAL(18,6)) AS sms_mo,
           CAST(coalesce(sum(bill_sms_mt_traffic_charges), 0) AS DECIMAL(18,6)) AS sms_mt,
           CAST(coalesce(sum(bill_sms_mo_msgs), 0) AS BIGINT) AS sms_mo_msgs,
           CAST(coalesce(sum(bill_sms_mt_msgs), 0) AS BIGINT) AS sms_mt_msgs,
           CAST(coalesce(sum(bill_pkt_kb), 0) AS DECIMAL(18,6)) AS pkt_kb
    FROM aeris_billable WHERE imsi IS NOT NULL GROUP BY month, imsi
)"""

ESEYE_CTE = f"""{LINES_CTE},
eseye_lines AS (
    SELECT month, file_path, line_no, file_rank,
           {_v('ItemRef')} AS item_ref, {_v('ICCID')} AS iccid, {_v('PackageID')} AS package_id,
           {_v('Description')} AS description, {_v('Currency')} AS currency, {_m('Quantity')} AS quantity, {_m('Rate')} AS rate, {_m('Amount')} AS amount
    FROM data
    WHERE supplier = 'Eseye' AND {_ok(('Quantity', 'DECIMAL(18,6)'), ('Rate', 'DECIMAL(18,6)'), ('Amount', 'DECIMAL(18,6)'))}
),
eseye_by_item AS (
    SELECT month, item_ref, iccid,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(18,6)) AS quantity,
           CAST(coalesce(sum(rate), 0) AS DECIMAL(18,6)) AS rate,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18,6)) AS amount,
           arg_min(package_id, file_rank * 10000000000 + line_no) FILTER (WHERE package_id IS NOT NULL) AS tariff,
           arg_min(currency, file_rank * 10000000000 + line_no) FILTER (WHERE currency IS NOT NULL) AS currency
    FROM (SELECT * REPLACE (trim(iccid, '''') AS iccid, trim(package_id, '''') AS package_id) FROM eseye_lines)
    WHERE item_ref IS NOT NULL AND iccid IS NOT NULL GROUP BY month, item_ref, iccid
),
eseye_pivot AS (
    SELECT month, iccid,
           max(CASE WHEN item_ref = 'Service' THEN 'Service' END) AS item_ref,
           max(CASE WHEN item_ref = 'Service' THEN tariff END) AS tariff,
           sum(CASE WHEN item_ref = 'Service' THEN amount END) AS rental,
           sum(CASE WHEN item_ref = 'Data' THEN amount END) AS data,
           sum(CASE WHEN item_ref IN ('SMS', 'APISMSMT') THEN amount END) AS sms
    FROM eseye_by_item WHERE item_ref IN ('Service', 'Data', 'SMS', 'APISMSMT') GROUP BY month, iccid
)"""

VODAFONE_CTE = f"""{LINES_CTE},
vodafone_lines AS (
    SELECT month, file_path, line_no, file_rank, {_v('IMSI')} AS imsi, {_v('TARIFF NAME')} AS tariff_name,
           {_m('NET CHARGE')} AS net_charge, {_v('PRODUCT')} AS product, {_v('USAGE TYPE DESC')} AS usage_type_desc
    FROM data
    WHERE supplier = 'Vodafone' AND {_v('PRODUCT')} IS NOT NULL AND {_ok(('NET CHARGE', 'DECIMAL(18,6)'))}
),
vodafone_by_usage AS (
    SELECT month, imsi, usage_type_desc,
           CAST(coalesce(sum(net_charge), 0) AS DECIMAL(18,6)) AS net_charge,
           arg_min(tariff_name, file_rank * 10000000000 + line_no) FILTER (WHERE tariff_name IS NOT NULL) AS tariff,
           arg_min(product, file_rank * 10000000000 + line_no) FILTER (WHERE product IS NOT NULL) AS product
    FROM vodafone_lines WHERE imsi IS NOT NULL AND usage_type_desc IS NOT NULL GROUP BY month, imsi, usage_type_desc
),
vodafone_pivot AS (
    SELECT month, imsi, arg_min_null(tariff, usage_type_desc) AS tariff,
           sum(CASE WHEN usage_type_desc IN ('Recurring Charge', 'Non Recurring Charge') THEN net_charge END) AS rental,
           sum(CASE WHEN usage_type_desc = 'Packet Data Usage' THEN net_charge END) AS data,
           sum(CASE WHEN usage_type_desc = 'SMS MO' THEN net_charge END) AS sms
    FROM vodafone_by_usage GROUP BY month, imsi
)"""

INVENTORY_CTE = """
wl_sims AS (SELECT DISTINCT UNNEST(sims, recursive := true) FROM sim_pages WHERE supplier = 'WL'),
details AS (
    SELECT iccid,
           CASE WHEN active_connection IS NULL OR active_connection.customer_tariff IS NULL OR mno_account IS NULL
                     OR mno_account.mno IS NULL THEN 'INACTIVE' ELSE active_connection.customer_tariff.name END AS tariff,
           CASE WHEN active_connection IS NULL OR active_connection.customer_tariff IS NULL OR mno_account IS NULL
                     OR mno_account.mno IS NULL THEN 'N/A' ELSE mno_account.mno.name END AS mno_account
    FROM (SELECT DISTINCT * FROM sim_details)
),
inv_base AS (
    SELECT s.iccid, s.id, s.imsi, s.msisdn, s.status, s.workflow_status, d.tariff, d.mno_account,
           CASE WHEN d.mno_account = 'Vodafone Global' THEN s.imsi ELSE s.msisdn END AS ctn
    FROM wl_sims s JOIN details d ON d.iccid = s.iccid
    WHERE s.iccid IS NOT NULL OR s.id IS NOT NULL OR s.imsi IS NOT NULL OR s.msisdn IS NOT NULL
       OR s.status IS NOT NULL OR s.workflow_status IS NOT NULL
),
inventory AS (
    SELECT 'WL' AS list, * FROM inv_base
    UNION ALL
    SELECT 'Intelligent' AS list, * FROM inv_base WHERE mno_account = 'intelligent'
)"""

PARSE_WL_INVOICES_SQL = f"WITH {WL_LINES_CTE.strip()} SELECT * FROM wl_lines"
AERIS_BY_IMSI_SQL = f"WITH {AERIS_CTE.strip()} SELECT * FROM aeris_by_imsi"
AERIS_BILLABLE_LINES_SQL = f"WITH {AERIS_CTE.strip()} SELECT * FROM aeris_billable"
PARSE_AERIS_INVOICES_SQL = f"WITH {AERIS_CTE.strip()} SELECT * FROM aeris_lines"
ESEYE_BY_ITEM_SQL = f"WITH {ESEYE_CTE.strip()} SELECT * FROM eseye_by_item"
ESEYE_CHARGE_PIVOT_SQL = f"""WITH {ESEYE_CTE.strip()}
SELECT *, CAST(coalesce(rental, 0) + coalesce(data, 0) + coalesce(sms, 0) AS DECIMAL(18,6)) AS total FROM eseye_pivot"""
PARSE_ESEYE_INVOICES_SQL = f"WITH {ESEYE_CTE.strip()} SELECT * FROM eseye_lines"
VODAFONE_BY_USAGE_SQL = f"WITH {VODAFONE_CTE.strip()} SELECT * FROM vodafone_by_usage"
VODAFONE_CHARGE_PIVOT_SQL = f"""WITH {VODAFONE_CTE.strip()}
SELECT *, CAST(coalesce(rental, 0) + coalesce(data, 0) + coalesce(sms, 0) AS DECIMAL(18,6)) AS total FROM vodafone_pivot"""
PARSE_VODAFONE_INVOICES_SQL = f"WITH {VODAFONE_CTE.strip()} SELECT * FROM vodafone_lines"
SIM_INVENTORY_SQL = f"WITH {INVENTORY_CTE.strip()} SELECT * FROM inventory"

ITEMISE_WL_SQL = f"""WITH {SNAPSHOT_CTE.strip()}, {WL_LINES_CTE.strip()}, {INVENTORY_CTE.strip()}
SELECT l.month, l.file_path, l.line_no, l.ctn, l.rental, l.gprs + l.gprsroam AS data, l.gprs_usage AS data_usage,
       l.sms + l.smsroam AS sms, l.sms_usage, l.nettotal AS total, i.iccid, i.imsi, i.status, i.tariff, i.mno_account,
       s.product_imei, coalesce(s.entity, 'Product not in registry') AS entity, s.sim,
       coalesce(s.product, '<deleted>') AS product, coalesce(s.state, '<deleted>') AS state
FROM wl_lines l
LEFT JOIN inventory i ON i.list = 'WL' AND i.ctn = l.ctn
LEFT JOIN snapshot s ON s.month = l.month AND s.sim = 'WL' AND s.imsi = i.imsi
WHERE l.supplier = 'WL'"""

ITEMISE_INTELLIGENT_SQL = f"""WITH {SNAPSHOT_CTE.strip()}, {WL_LINES_CTE.strip()}, {INVENTORY_CTE.strip()}
SELECT l.month, l.file_path, l.line_no, l.ctn, l.rental, l.gprs + l.gprsroam AS data, l.gprs_usage AS data_usage,
       l.sms + l.smsroam AS sms, l.sms_usage, l.nettotal AS total, i.iccid, i.status, i.tariff, i.mno_account,
       s.product_imei, coalesce(s.entity, 'Unassigned spare part') AS entity, s.sim,
       coalesce(s.product, '<spare part>') AS product, coalesce(s.state, '<spare_part>') AS state
FROM wl_lines l
LEFT JOIN inventory i ON i.list = 'Intelligent' AND i.ctn = l.ctn
LEFT JOIN snapshot s ON s.month = l.month AND s.sim = 'Intelligent' AND s.iccid = i.iccid
WHERE l.supplier = 'Intelligent'"""

ITEMISE_AERIS_SQL = f"""WITH {SNAPSHOT_CTE.strip()}, {AERIS_CTE.strip()}
SELECT a.*, CAST(a.sms_mo + a.sms_mt AS DECIMAL(18,6)) AS sms, s.product_imei,
       coalesce(s.entity, 'Unassigned spare part') AS entity, s.sim,
       coalesce(s.product, '<spare part>') AS product, coalesce(s.state, '<spare_part>') AS state
FROM aeris_by_imsi a LEFT JOIN snapshot s ON s.month = a.month AND s.sim = 'Aeris' AND s.imsi = a.imsi"""

ITEMISE_ESEYE_SQL = f"""WITH {SNAPSHOT_CTE.strip()}, {ESEYE_CTE.strip()}
SELECT e.month, e.item_ref, e.iccid, coalesce(e.tariff, 'SMS') AS tariff, e.rental, e.data, e.sms,
       CAST(coalesce(e.rental, 0) + coalesce(e.data, 0) + coalesce(e.sms, 0) AS DECIMAL(18,6)) AS total,
       coalesce(s.entity, 'Unassigned spare part') AS entity, s.product_imei,
       coalesce(s.state, '<spare_part>') AS state, coalesce(s.product, '<spare part>') AS product
FROM eseye_pivot e LEFT JOIN snapshot s ON s.month = e.month AND s.sim = 'Eseye' AND s.iccid = e.iccid"""

ITEMISE_VODAFONE_SQL = f"""WITH {SNAPSHOT_CTE.strip()}, {VODAFONE_CTE.strip()}
SELECT v.month, v.imsi, coalesce(v.tariff, '<deleted>') AS tariff, v.rental, v.data, v.sms,
       CAST(coalesce(v.rental, 0) + coalesce(v.data, 0) + coalesce(v.sms, 0) AS DECIMAL(18,6)) AS total,
       s.product_imei, coalesce(s.entity, 'Product not in registry') AS entity, s.sim, s.iccid,
       coalesce(s.product, '<deleted>') AS product, coalesce(s.state, '<deleted>') AS state
FROM vodafone_pivot v LEFT JOIN snapshot s ON s.month = v.month AND s.imsi = v.imsi"""

STREAMED_INVOICE_PARSE_SQL = f"""
SELECT supplier, month, file_path, line_no, ctn AS sim_ref, nettotal AS amount FROM ({PARSE_WL_INVOICES_SQL})
UNION ALL SELECT 'Aeris', month, file_path, line_no, imsi, total_device_charges FROM ({PARSE_AERIS_INVOICES_SQL})
UNION ALL SELECT 'Eseye', month, file_path, line_no, iccid, amount FROM ({PARSE_ESEYE_INVOICES_SQL})
UNION ALL SELECT 'Vodafone', month, file_path, line_no, imsi, net_charge FROM ({PARSE_VODAFONE_INVOICES_SQL})"""

SIM_LIST_EXPORT_SQL = f"""WITH {INVENTORY_CTE.strip()}
SELECT list, iccid, CAST(id AS VARCHAR) AS id, imsi, msisdn, status, workflow_status, tariff, mno_account, ctn
FROM inventory"""
