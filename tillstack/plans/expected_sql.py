"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names.  The staged models are written once as common table
expressions and shared by the report queries.  Counts are cast to BIGINT and
ratios computed as one division of doubles, so the results line up with the
Spark jobs' types.
"""

STAGED_CTES = """
clean_documents AS (
    SELECT document_id,
           CAST(recordingdate AS DATE) AS receipt_date,
           CAST(CAST(recordingdate AS DATE) AS TIMESTAMP) + to_seconds(printtime) AS receipt_datetime,
           strftime(CAST(CAST(recordingdate AS DATE) AS TIMESTAMP) + to_seconds(printtime), '%H:%M:%S') AS receipt_time,
           documenttype AS document_type,
           CAST(generaltotalincludevat AS DECIMAL(18,2)) AS total_amount_inc_vat,
           s__sequence AS source_sequence
    FROM pos_documents WHERE document_id IS NOT NULL
),
clean_document_lines AS (
    SELECT document_id, item_id, details AS item_name,
           CAST(itemsqty AS DECIMAL(18,3)) AS quantity,
           CAST(totalperline_incvat AS DECIMAL(18,2)) AS line_total_inc_vat
    FROM documentlines WHERE document_id IS NOT NULL AND item_id IS NOT NULL
),
clean_payments AS (
    SELECT receipt_id AS document_id, paymenttype AS payment_type,
           CASE WHEN paymenttype = 3 THEN 1 ELSE 0 END AS is_credit,
           creditcardtype AS credit_card_type,
           accountnumber_moreinfo AS account_number_moreinfo
    FROM receiptlines WHERE receipt_id IS NOT NULL
),
payment_context AS (
    SELECT document_id, min(payment_type) AS payment_type, max(is_credit) AS is_credit,
           min(credit_card_type) AS credit_card_type
    FROM clean_payments WHERE account_number_moreinfo IS DISTINCT FROM '2'
    GROUP BY document_id
),
sales_line_items AS (
    SELECT l.document_id, h.receipt_datetime, h.receipt_date, h.receipt_time AS sale_time,
           h.document_type, l.item_id, l.item_name, l.quantity, l.line_total_inc_vat,
           h.total_amount_inc_vat AS receipt_total_inc_vat, p.payment_type, p.is_credit,
           p.credit_card_type,
           CASE WHEN h.total_amount_inc_vat < 0 THEN 1 ELSE 0 END AS is_return,
           h.source_sequence
    FROM clean_document_lines l
    JOIN clean_documents h ON h.document_id = l.document_id
    JOIN payment_context p ON p.document_id = l.document_id
),
daily_store_sales AS (
    SELECT receipt_date AS sale_date, sum(line_total_inc_vat) AS total_sales_amount,
           sum(quantity) AS total_units_sold, CAST(count(DISTINCT document_id) AS BIGINT) AS ticket_count
    FROM sales_line_items GROUP BY receipt_date
),
clean_items AS (
    SELECT item_id, itemdesc AS item_name, itemtype AS item_type_id,
           CAST(costperunit AS DECIMAL(18,2)) AS cost_per_unit,
           CAST(round(costperunit * 1.18, 2) AS DECIMAL(18,2)) AS cost_per_unit_inc_vat,
           CAST(price1 AS DECIMAL(18,2)) AS sale_price,
           CAST(round(price1 - costperunit * 1.18, 2) AS DECIMAL(18,2)) AS profit_per_unit_inc_vat
    FROM pos_items WHERE item_id IS NOT NULL
),
clean_item_types AS (
    SELECT type_id AS item_type_id, typedesc AS item_type_name FROM itemtypes WHERE type_id IS NOT NULL
),
store_stock AS (
    SELECT * FROM inventory WHERE card_id = 11 AND cardsgroup = 3 AND item_id IS NOT NULL
),
work_shift_punches AS (
    SELECT employee_id, employee_name, movementtype, attendancedatetime, sourcesequence,
           lead(movementtype) OVER w AS next_code,
           lead(attendancedatetime) OVER w AS next_ts,
           lead(sourcesequence) OVER w AS next_seq
    FROM fact_attendance_event
    WHERE employee_id IS NOT NULL AND movementtype IN (1, 2, 91, 92)
    WINDOW w AS (PARTITION BY employee_id ORDER BY attendancedatetime, sourcesequence)
),
work_shifts AS (
    SELECT employee_id, employee_name, CAST(attendancedatetime AS DATE) AS shift_date,
           attendancedatetime AS shift_start_ts, next_ts AS shift_end_ts,
           sourcesequence AS start_sequence, next_seq AS end_sequence,
           CAST(date_diff('second', attendancedatetime, next_ts) AS BIGINT) AS secs,
           CAST(CAST((date_diff('second', attendancedatetime, next_ts) * 100 + 1800) // 3600 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS shift_duration_hours,
           CASE WHEN CAST(attendancedatetime AS DATE) <> CAST(next_ts AS DATE) THEN 1 ELSE 0 END AS is_cross_midnight,
           CASE WHEN movementtype IN (91, 92) OR next_code IN (91, 92) THEN 1 ELSE 0 END AS is_manual_correction
    FROM work_shift_punches
    WHERE movementtype IN (1, 91) AND next_code IN (2, 92)
),
daily_product_sales AS (
    SELECT receipt_date AS sale_date, item_id, sum(quantity) AS sold_qty,
           sum(line_total_inc_vat) AS net_sales_amount,
           sum(CASE WHEN is_return = 1 THEN quantity ELSE CAST(0 AS DECIMAL(18,3)) END) AS return_qty,
           CAST(count(DISTINCT document_id) AS BIGINT) AS tickets_count
    FROM sales_line_items GROUP BY receipt_date, item_id
),
current_stock AS (
    SELECT item_id,
           sum(CAST(inventorybalance AS DECIMAL(18,3))) AS current_inventory_qty,
           sum(CAST(countedinventory AS DECIMAL(18,3))) AS counted_inventory_qty,
           CAST(sum(CAST(inventorybalance AS DECIMAL(18,3))) - sum(CAST(countedinventory AS DECIMAL(18,3))) AS DECIMAL(28,3)) AS inventory_gap_qty
    FROM store_stock GROUP BY item_id
),
velocity_sales AS (
    SELECT item_id,
           sum(CASE WHEN sale_date > a.as_of - 7 THEN sold_qty ELSE 0 END) AS s7,
           sum(sold_qty) AS s30
    FROM daily_product_sales, (SELECT max(sale_date) AS as_of FROM daily_product_sales) a
    WHERE sale_date > a.as_of - 30 AND sale_date <= a.as_of
    GROUP BY item_id
),
product_velocity AS (
    SELECT c.item_id, c.current_inventory_qty,
           CAST(coalesce(v.s7, 0) AS DECIMAL(28,3)) AS sold_qty_7d,
           CAST(coalesce(v.s30, 0) AS DECIMAL(28,3)) AS sold_qty_30d,
           CAST(coalesce(v.s30, 0) AS DOUBLE) / 30 AS avg_daily_sales_30d,
           CASE WHEN c.current_inventory_qty > 0 THEN CAST(coalesce(v.s30, 0) AS DOUBLE) / CAST(c.current_inventory_qty AS DOUBLE) END AS sales_inventory_ratio_30d,
           CASE WHEN coalesce(v.s30, 0) > 0 THEN CAST(greatest(c.current_inventory_qty, 0) AS DOUBLE) * 30 / CAST(v.s30 AS DOUBLE) END AS days_of_cover_30d,
           CASE WHEN coalesce(v.s30, 0) <= 0 THEN 'none' WHEN v.s30 < 7 THEN 'slow' WHEN v.s30 < 30 THEN 'medium' ELSE 'fast' END AS velocity_band
    FROM current_stock c LEFT JOIN velocity_sales v ON v.item_id = c.item_id
),
stock_health AS (
    SELECT item_id,
           CASE WHEN current_inventory_qty <= 0 THEN 'out_of_stock'
                WHEN sold_qty_30d <= 0 THEN 'dead_stock'
                WHEN current_inventory_qty * 30 < sold_qty_30d * 7 THEN 'stockout_risk'
                WHEN current_inventory_qty * 30 > sold_qty_30d * 90 THEN 'overstock'
                ELSE 'healthy' END AS stock_status,
           current_inventory_qty, days_of_cover_30d
    FROM product_velocity
),
category_names AS (
    SELECT item_type_id, min(item_type_name) AS item_type_name FROM clean_item_types GROUP BY item_type_id
),
calendar AS (
    SELECT d AS date_actual, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month_number,
           strftime(d, '%B') AS month_name, CAST(day(d) AS INT) AS day_number,
           CAST(dayofweek(d) AS INT) AS day_of_week_number, strftime(d, '%A') AS day_name,
           CAST(quarter(d) AS INT) AS quarter,
           d - CAST(dayofweek(d) AS INT) AS week_start_date,
           d - CAST(dayofweek(d) AS INT) + 6 AS week_end_date,
           dayofweek(d) IN (5, 6) AS is_weekend,
           printf('%d-%02d', isoyear(d), week(d)) AS year_week
    FROM (SELECT CAST(unnest(generate_series(s, greatest(s, DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE) AS d
          FROM (SELECT min(CAST(recordingdate AS DATE)) AS s FROM pos_documents) WHERE s IS NOT NULL)
)
"""


def _with(body: str) -> str:
    return "WITH " + STAGED_CTES + body


DAILY_SALES_REPORT_SQL = _with("""
SELECT sale_date, total_sales_amount, total_units_sold, ticket_count,
       CAST(total_sales_amount AS DOUBLE) / ticket_count AS avg_ticket_amount
FROM daily_store_sales
""")


CLEAN_DOCUMENTS_SQL = _with("SELECT * FROM clean_documents")
CLEAN_DOCUMENT_LINES_SQL = _with("SELECT * FROM clean_document_lines")
CLEAN_PAYMENTS_SQL = _with("SELECT * FROM clean_payments")
CLEAN_ITEMS_SQL = _with("SELECT * FROM clean_items")
CLEAN_ITEM_TYPES_SQL = _with("SELECT * FROM clean_item_types")
CLEAN_EMPLOYEES_SQL = "SELECT emplyeenumber AS employee_id, longname AS employee_name FROM employees WHERE emplyeenumber IS NOT NULL"
PAYMENT_CONTEXT_SQL = _with("SELECT * FROM payment_context")
SALES_LINE_ITEMS_SQL = _with("SELECT * FROM sales_line_items")
DAILY_PRODUCT_SALES_SQL = _with("SELECT * FROM daily_product_sales")
DAILY_STORE_SALES_SQL = _with("SELECT * FROM daily_store_sales")

ENRICH_INVENTORY_SQL = _with("""
SELECT s.item_id,
       CAST(s.openinginventory AS DECIMAL(18,3)) AS opening_inventory_qty,
       CAST(s.inventorybalance AS DECIMAL(18,3)) AS inventory_balance_qty,
       CAST(s.countedinventory AS DECIMAL(18,3)) AS counted_inventory_qty,
       i.item_type_id AS product_category_id, t.item_type_name AS product_category_name,
       i.item_name, i.cost_per_unit AS unit_cost, i.cost_per_unit_inc_vat AS unit_cost_inc_vat,
       i.sale_price AS unit_sale_price, i.profit_per_unit_inc_vat
FROM store_stock s
LEFT JOIN clean_items i ON i.item_id = s.item_id
LEFT JOIN clean_item_types t ON t.item_type_id = i.item_type_id
""")

CLEAN_ATTENDANCE_SQL = """
SELECT a.emplyee_id AS employee_id, e.longname AS employee_name,
       CAST(a.datesetting AS DATE) AS attendance_date,
       printf('%02d:%02d:%02d', (a.hourtime % 86400) // 3600, ((a.hourtime % 86400) // 60) % 60, a.hourtime % 60) AS attendance_time,
       a.datesetting + to_seconds(a.hourtime) AS attendance_datetime,
       a.movementtype AS movement_type, a.attendancerecordingtype AS recording_type,
       a.front_office, a.mark, a.exceeded, a.s__sequence AS source_sequence
FROM employeesattendance a
LEFT JOIN (SELECT * FROM employees WHERE emplyeenumber IS NOT NULL) e ON e.emplyeenumber = a.emplyee_id
WHERE a.emplyee_id IS NOT NULL AND a.datesetting IS NOT NULL AND a.hourtime IS NOT NULL
"""

ATTENDANCE_DETAIL_SQL = "SELECT *, " + """
       CASE WHEN movement_type IN (1, 91) THEN 'IN' WHEN movement_type IN (2, 92) THEN 'OUT' ELSE 'UNKNOWN' END AS action_type,
       CAST(substr(attendance_time, 1, 2) AS INT) AS hour_of_day,
       CAST(substr(attendance_time, 1, 2) AS INT) * 60 + CAST(substr(attendance_time, 4, 2) AS INT) AS minute_of_day
FROM (""" + CLEAN_ATTENDANCE_SQL + ")"

ITEMS_PASSTHROUGH_SQL = "SELECT * FROM pos_items WHERE item_id IS NOT NULL"

SALES_FACT_SQL = _with("""
SELECT md5(concat_ws('||', coalesce(CAST(document_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                     coalesce(strftime(receipt_date, '%Y-%m-%d'), ''), coalesce(CAST(source_sequence AS VARCHAR), ''),
                     coalesce(CAST(line_total_inc_vat AS VARCHAR), ''))) AS sales_key,
       document_id, receipt_datetime, receipt_date, item_id, quantity,
       line_total_inc_vat AS net_sales_amount, receipt_total_inc_vat AS gross_sales_amount,
       is_return, payment_type, is_credit, source_sequence
FROM sales_line_items
""")

SALES_BY_PAYMENT_SQL = """
WITH h AS (
    SELECT *, CASE WHEN printtime IS NOT NULL THEN printf('%02d:%02d', printtime // 3600, (printtime // 60) % 60) END AS st
    FROM pos_documents
)
SELECT h.document_id,
       concat(coalesce(CAST(CAST(h.recordingdate AS DATE) AS VARCHAR), ''), ' ', coalesce(h.st, '')) AS receiptdatetime,
       CAST(h.recordingdate AS DATE) AS receiptdate, h.st AS sale_time, h.documenttype,
       l.item_id, l.details AS itemname, l.itemsqty AS quantity, l.totalperline_incvat AS linetotal_incvat,
       h.generaltotalincludevat AS receipttotal_incvat, r.paymenttype,
       CASE WHEN r.paymenttype = 3 THEN 1 ELSE 0 END AS iscredit, r.creditcardtype, c.carddesc,
       CASE WHEN h.generaltotalincludevat < 0 THEN 1 ELSE 0 END AS isreturn,
       h.s__sequence AS sourcedocumentsequence
FROM h JOIN documentlines l ON l.document_id = h.document_id
JOIN receiptlines r ON r.receipt_id = h.document_id
LEFT JOIN creditcardstypes c ON c.creditcardtype = r.creditcardtype
WHERE r.accountnumber_moreinfo IS NOT NULL AND r.accountnumber_moreinfo <> '2'
"""

RETURNS_BY_ITEM_SQL = _with("""
SELECT document_id, item_id, sum(quantity) AS return_qty, sum(line_total_inc_vat) AS return_amount
FROM sales_line_items WHERE is_return = 1 GROUP BY document_id, item_id
""")

DAILY_PAYMENT_MIX_SQL = _with("""
SELECT s.sale_date, s.payment_type, s.credit_card_type, c.carddesc AS card_desc, s.ticket_count, s.sales_amount
FROM (SELECT receipt_date AS sale_date, payment_type, credit_card_type,
             CAST(count(DISTINCT document_id) AS BIGINT) AS ticket_count, sum(line_total_inc_vat) AS sales_amount
      FROM sales_line_items GROUP BY 1, 2, 3) s
LEFT JOIN creditcardstypes c ON c.creditcardtype = s.credit_card_type
""")

CATEGORY_DAILY_SALES_SQL = _with("""
SELECT s.receipt_date AS sale_date, i.item_type_id, n.item_type_name,
       sum(s.quantity) AS units, sum(s.line_total_inc_vat) AS sales_amount,
       CAST(count(DISTINCT s.document_id) AS BIGINT) AS ticket_count
FROM sales_line_items s
LEFT JOIN clean_items i ON i.item_id = s.item_id
LEFT JOIN category_names n ON n.item_type_id = i.item_type_id
GROUP BY 1, 2, 3
""")

ITEM_PROFITABILITY_SQL = _with("""
SELECT p.item_id, i.item_name, p.units, p.revenue,
       CAST(p.units * i.cost_per_unit_inc_vat AS DECIMAL(38,5)) AS cost_inc_vat,
       CAST(p.revenue - p.units * i.cost_per_unit_inc_vat AS DECIMAL(38,5)) AS gross_profit,
       CASE WHEN p.revenue <> 0 AND i.cost_per_unit_inc_vat IS NOT NULL
            THEN CAST(p.revenue - p.units * i.cost_per_unit_inc_vat AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END AS margin_pct
FROM (SELECT item_id, sum(quantity) AS units, sum(line_total_inc_vat) AS revenue FROM sales_line_items GROUP BY item_id) p
JOIN clean_items i ON i.item_id = p.item_id
""")

SALES_LINE_QUARANTINE_SQL = _with("""
SELECT * FROM (
  SELECT l.*,
         CASE WHEN l.document_id IS NULL THEN 'null_document'
              WHEN l.item_id IS NULL THEN 'null_item'
              WHEN NOT EXISTS (SELECT 1 FROM clean_documents h WHERE h.document_id = l.document_id) THEN 'no_header'
              WHEN NOT EXISTS (SELECT 1 FROM payment_context p WHERE p.document_id = l.document_id) THEN 'no_valid_payment'
         END AS reason
  FROM documentlines l) q
WHERE reason IS NOT NULL
""")

RECEIPT_RECONCILIATION_SQL = _with("""
SELECT h.document_id, h.header_total, s.lines_total, CAST(coalesce(s.n, 0) AS BIGINT) AS line_count,
       CAST(h.header_total - s.lines_total AS DECIMAL(28,2)) AS difference
FROM (SELECT DISTINCT document_id, total_amount_inc_vat AS header_total FROM clean_documents) h
LEFT JOIN (SELECT document_id, sum(line_total_inc_vat) AS lines_total, count(*) AS n
           FROM clean_document_lines GROUP BY document_id) s ON s.document_id = h.document_id
WHERE h.header_total IS NULL OR coalesce(s.n, 0) = 0 OR h.header_total <> s.lines_total
""")

CURRENT_STOCK_SQL = _with("SELECT * FROM current_stock")
PRODUCT_VELOCITY_SQL = _with("SELECT * FROM product_velocity")
STOCK_HEALTH_SQL = _with("SELECT * FROM stock_health")
PRODUCT_VELOCITY_REPORT_SQL = _with(
    "SELECT item_id, current_inventory_qty, sold_qty_30d, days_of_cover_30d, velocity_band FROM product_velocity"
)
INVENTORY_RISK_REPORT_SQL = _with("SELECT * FROM stock_health WHERE stock_status <> 'healthy'")

INVENTORY_LISTING_SQL = "SELECT item_id, opening_inventory_qty AS openinginventory, inventory_balance_qty AS inventorybalance, " + """
       counted_inventory_qty AS countedinventory, product_category_name AS category, item_name AS itemdesc,
       profit_per_unit_inc_vat AS profit_per_unit_incvat, unit_cost AS cost, unit_cost_inc_vat AS costperunit_incvat,
       unit_sale_price AS sale_price, product_category_id AS category_id
FROM (""" + ENRICH_INVENTORY_SQL + ")"

STOCK_LOOKUP_SQL = """
SELECT v.item_id, v.card_id, v.cardsgroup, v.openinginventory, v.inventorybalance, v.countedinventory, i.itemdesc
FROM inventory v JOIN pos_items i ON i.item_id = v.item_id
WHERE i.itemdesc = 'Carrier bag'
"""

INVENTORY_VALUATION_SQL = _with("""
SELECT i.item_type_id, n.item_type_name, count(*) AS items,
       CAST(sum(greatest(c.current_inventory_qty, 0)) AS DECIMAL(28,3)) AS stock_qty,
       CAST(round(sum(greatest(c.current_inventory_qty, 0) * i.cost_per_unit), 2) AS DECIMAL(28,2)) AS value_at_cost,
       CAST(round(sum(greatest(c.current_inventory_qty, 0) * i.sale_price), 2) AS DECIMAL(28,2)) AS value_at_price,
       count(*) FILTER (WHERE i.cost_per_unit IS NULL) AS items_without_cost
FROM current_stock c
LEFT JOIN clean_items i ON i.item_id = c.item_id
LEFT JOIN category_names n ON n.item_type_id = i.item_type_id
GROUP BY 1, 2
""")

PRODUCT_PERFORMANCE_SQL = _with("""
, per_item AS (
    SELECT item_id, sum(line_total_inc_vat) AS sales_amount, sum(quantity) AS units,
           CAST(count(DISTINCT document_id) AS BIGINT) AS tickets
    FROM sales_line_items WHERE item_id IS NOT NULL GROUP BY item_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY sales_amount DESC, item_id) AS sales_rank FROM per_item
), stock AS (
    SELECT item_id, sum(CAST(openinginventory AS DECIMAL(18,3))) AS opening_qty,
           sum(CAST(inventorybalance AS DECIMAL(18,3))) AS stock_qty
    FROM store_stock GROUP BY item_id
)
SELECT CAST(r.sales_rank AS INT) AS sales_rank, r.item_id, i.item_name, r.sales_amount, r.units, r.tickets,
       s.opening_qty, s.stock_qty,
       CASE WHEN (s.opening_qty + s.stock_qty) / 2 > 0
            THEN CAST(r.units AS DOUBLE) / (CAST(s.opening_qty + s.stock_qty AS DOUBLE) / 2) END AS turnover
FROM ranked r LEFT JOIN clean_items i ON i.item_id = r.item_id LEFT JOIN stock s ON s.item_id = r.item_id
WHERE r.sales_rank <= 20
""")

WORK_SHIFTS_SQL = _with("""
SELECT employee_id, employee_name, shift_date, shift_start_ts, shift_end_ts,
       strftime(shift_start_ts, '%H:%M') AS shift_start_time, strftime(shift_end_ts, '%H:%M') AS shift_end_time,
       printf('%02d:%02d', secs // 3600, (secs // 60) % 60) AS shift_duration_hhmm,
       CAST(hour(shift_start_ts) AS INT) AS shift_start_hour, CAST(hour(shift_end_ts) AS INT) AS shift_end_hour,
       secs // 60 AS shift_duration_minutes, shift_duration_hours, start_sequence, end_sequence,
       is_cross_midnight, is_manual_correction
FROM work_shifts
""")

NORMALIZED_PUNCHES_SQL = """
WITH a AS (""" + CLEAN_ATTENDANCE_SQL + """),
d AS (
    SELECT employee_id, employee_name, attendance_datetime,
           CASE WHEN movement_type IN (1, 91) THEN 'IN' ELSE 'OUT' END AS dir,
           movement_type, source_sequence
    FROM a WHERE movement_type IN (1, 2, 91, 92)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, attendance_datetime, dir ORDER BY source_sequence, movement_type) AS rn,
           min(employee_name) OVER (PARTITION BY employee_id, attendance_datetime, dir) AS nm
    FROM d
)
SELECT employee_id, nm AS employee_name, attendance_datetime, dir AS movement_type,
       movement_type AS raw_movement_code, source_sequence
FROM r WHERE rn = 1
"""

DAILY_EMPLOYEE_HOURS_SQL = _with("""
SELECT shift_date, employee_id, sum(shift_duration_hours) AS total_shift_hours, count(*) AS shift_count
FROM work_shifts GROUP BY 1, 2
""")

SHIFT_FACT_SQL = _with("""
SELECT md5(concat_ws('||', CAST(employee_id AS VARCHAR), CAST(start_sequence AS VARCHAR), CAST(end_sequence AS VARCHAR))) AS shift_key,
       employee_id, shift_date, shift_duration_hours
FROM work_shifts
""")

EMPLOYEE_PRODUCTIVITY_SQL = _with("""
, receipts AS (
    SELECT document_id, receipt_datetime, sum(line_total_inc_vat) AS amount
    FROM sales_line_items WHERE receipt_datetime IS NOT NULL GROUP BY 1, 2
), pairs AS (
    SELECT r.document_id, r.receipt_datetime, r.amount, s.employee_id, s.shift_date
    FROM receipts r JOIN work_shifts s
      ON s.shift_start_ts <= r.receipt_datetime AND r.receipt_datetime < s.shift_end_ts
), shares AS (
    SELECT employee_id, shift_date,
           CAST(amount AS DOUBLE) / count(*) OVER (PARTITION BY document_id, receipt_datetime) AS share
    FROM pairs
), attr AS (
    SELECT employee_id, shift_date, sum(share) AS attributed FROM shares GROUP BY 1, 2
), hours AS (
    SELECT employee_id, shift_date, sum(shift_duration_hours) AS hours_worked FROM work_shifts GROUP BY 1, 2
)
SELECT h.employee_id, h.shift_date, h.hours_worked, coalesce(a.attributed, 0) AS attributed_sales,
       CASE WHEN h.hours_worked <> 0 THEN coalesce(a.attributed, 0) / CAST(h.hours_worked AS DOUBLE) END AS sales_per_hour
FROM hours h LEFT JOIN attr a ON a.employee_id = h.employee_id AND a.shift_date = h.shift_date
""")

UNPAIRED_PUNCHES_SQL = _with("""
SELECT sourcesequence, employee_id, employee_name, movementtype, attendancedatetime,
       CASE WHEN movementtype IN (1, 91) THEN 'in_without_out' ELSE 'out_without_in' END AS issue
FROM fact_attendance_event
WHERE employee_id IS NOT NULL AND movementtype IN (1, 2, 91, 92)
  AND sourcesequence NOT IN (SELECT start_sequence FROM work_shifts UNION ALL SELECT end_sequence FROM work_shifts)
""")

EMPLOYEE_HOURS_REPORT_SQL = _with("""
SELECT employee_id, strftime(shift_date, '%Y-%m') AS month, min(employee_name) AS employee_name,
       count(*) AS shifts, sum(shift_duration_hours) AS total_hours,
       CAST(sum(is_manual_correction) AS BIGINT) AS manual_corrections,
       CAST(sum(is_cross_midnight) AS BIGINT) AS cross_midnight, max(shift_duration_hours) AS longest_shift_hours
FROM work_shifts GROUP BY 1, 2
""")

HOURLY_STAFFING_SQL = _with("""
, traffic AS (
    SELECT CAST(receipt_datetime AS DATE) AS sale_date, CAST(hour(receipt_datetime) AS INT) AS hour,
           CAST(count(DISTINCT document_id) AS BIGINT) AS receipts, sum(line_total_inc_vat) AS sales_amount
    FROM sales_line_items WHERE receipt_datetime IS NOT NULL GROUP BY 1, 2
), spans AS (
    SELECT employee_id, shift_start_ts, shift_end_ts,
           unnest(generate_series(date_trunc('hour', shift_start_ts), date_trunc('hour', shift_end_ts), INTERVAL 1 HOUR)) AS h
    FROM work_shifts
), staff AS (
    SELECT CAST(h AS DATE) AS sale_date, CAST(hour(h) AS INT) AS hour, CAST(count(DISTINCT employee_id) AS BIGINT) AS staff_on_duty
    FROM spans WHERE shift_start_ts < h + INTERVAL 1 HOUR AND shift_end_ts > h GROUP BY 1, 2
)
SELECT coalesce(t.sale_date, s.sale_date) AS sale_date, coalesce(t.hour, s.hour) AS hour,
       coalesce(t.receipts, 0) AS receipts, coalesce(t.sales_amount, 0) AS sales_amount,
       coalesce(s.staff_on_duty, 0) AS staff_on_duty
FROM traffic t FULL OUTER JOIN staff s ON s.sale_date = t.sale_date AND s.hour = t.hour
""")

DATE_DIMENSION_SQL = _with("SELECT * FROM calendar")

WEEKLY_SALES_SQL = _with("""
SELECT receipt_date - CAST(dayofweek(receipt_date) AS INT) AS week_start_date,
       receipt_date - CAST(dayofweek(receipt_date) AS INT) + 6 AS week_end_date,
       sum(line_total_inc_vat) AS total_sales_amount, sum(quantity) AS total_units_sold,
       CAST(count(DISTINCT document_id) AS BIGINT) AS ticket_count,
       CAST(sum(line_total_inc_vat) AS DOUBLE) / count(DISTINCT document_id) AS avg_ticket_amount
FROM sales_line_items WHERE receipt_date IS NOT NULL GROUP BY 1, 2
""")

MONTHLY_SALES_SQL = _with("""
SELECT CAST(year(receipt_date) AS INT) AS year, CAST(month(receipt_date) AS INT) AS month_number,
       strftime(min(receipt_date), '%B') AS month_name,
       sum(line_total_inc_vat) AS total_sales_amount, sum(quantity) AS total_units_sold,
       CAST(count(DISTINCT document_id) AS BIGINT) AS ticket_count,
       CAST(sum(line_total_inc_vat) AS DOUBLE) / count(DISTINCT document_id) AS avg_ticket_amount
FROM sales_line_items WHERE receipt_date IS NOT NULL GROUP BY 1, 2
""")

HOURLY_TRAFFIC_SQL = _with("""
SELECT CAST(dayofweek(receipt_datetime) AS INT) AS day_of_week_number, CAST(hour(receipt_datetime) AS INT) AS hour,
       min(strftime(receipt_datetime, '%A')) AS day_name,
       CAST(count(DISTINCT document_id) AS BIGINT) AS receipts, sum(line_total_inc_vat) AS sales_amount,
       CAST(count(DISTINCT CAST(receipt_datetime AS DATE)) AS BIGINT) AS days,
       CAST(count(DISTINCT document_id) AS DOUBLE) / count(DISTINCT CAST(receipt_datetime AS DATE)) AS avg_receipts_per_day
FROM sales_line_items WHERE receipt_datetime IS NOT NULL GROUP BY 1, 2
""")

CALENDAR_INSIGHTS_SQL = _with("""
SELECT c.year, c.month_number, c.is_weekend, count(*) AS days, count(s.sale_date) AS sales_days,
       CAST(sum(coalesce(s.total_sales_amount, 0)) AS DECIMAL(28,2)) AS total_sales_amount,
       CAST(sum(coalesce(s.total_sales_amount, 0)) AS DOUBLE) / count(*) AS avg_daily_sales
FROM calendar c LEFT JOIN daily_store_sales s ON s.sale_date = c.date_actual
GROUP BY 1, 2, 3
""")

DAILY_SALES_CALENDAR_SQL = _with("""
, base AS (
    SELECT c.date_actual, c.day_name, c.is_weekend, c.week_start_date,
           coalesce(s.total_sales_amount, 0) AS total_sales_amount,
           coalesce(s.total_units_sold, 0) AS total_units_sold,
           coalesce(s.ticket_count, 0) AS ticket_count
    FROM calendar c LEFT JOIN daily_store_sales s ON s.sale_date = c.date_actual
)
SELECT *, CAST(sum(total_sales_amount) OVER w7 AS DECIMAL(28,2)) AS sales_7d,
       CAST(sum(ticket_count) OVER w7 AS BIGINT) AS tickets_7d,
       CAST(sum(total_sales_amount) OVER w28 AS DOUBLE) / count(*) OVER w28 AS avg_daily_sales_28d
FROM base
WINDOW w7 AS (ORDER BY date_actual ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w28 AS (ORDER BY date_actual ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
""")

MONTHLY_SUMMARY_SQL = _with("""
, s AS (
    SELECT strftime(receipt_date, '%Y-%m') AS month, sum(line_total_inc_vat) AS amount,
           CAST(count(DISTINCT document_id) AS BIGINT) AS tickets,
           sum(CASE WHEN is_return = 1 THEN line_total_inc_vat END) AS returns
    FROM sales_line_items WHERE receipt_date IS NOT NULL GROUP BY 1
), h AS (
    SELECT strftime(shift_date, '%Y-%m') AS month, sum(shift_duration_hours) AS hours FROM work_shifts GROUP BY 1
)
SELECT coalesce(s.month, h.month) AS month, coalesce(s.amount, 0) AS total_sales_amount,
       coalesce(s.tickets, 0) AS ticket_count,
       CASE WHEN coalesce(s.tickets, 0) > 0 THEN CAST(s.amount AS DOUBLE) / s.tickets END AS avg_ticket_amount,
       coalesce(s.returns, 0) AS return_amount, coalesce(h.hours, 0) AS worked_hours,
       CASE WHEN coalesce(h.hours, 0) <> 0 THEN CAST(coalesce(s.amount, 0) AS DOUBLE) / CAST(h.hours AS DOUBLE) END AS sales_per_worked_hour
FROM s FULL OUTER JOIN h ON h.month = s.month
""")

PRODUCT_DIMENSION_SQL = _with("""
SELECT md5(CAST(i.item_id AS VARCHAR)) AS product_key, i.item_id, i.item_name, n.item_type_name AS category_name
FROM clean_items i LEFT JOIN category_names n ON n.item_type_id = i.item_type_id
""")

EMPLOYEE_DIMENSION_SQL = """
SELECT md5(CAST(employee_id AS VARCHAR)) AS employee_key, employee_id, min(employee_name) AS employee_name
FROM (SELECT employee_id, employee_name FROM (""" + CLEAN_EMPLOYEES_SQL + """)
      UNION ALL SELECT employee_id, employee_name FROM (""" + CLEAN_ATTENDANCE_SQL + """))
GROUP BY employee_id
"""

NULL_CHECKS_SQL = """
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'pos_items' AS table_name, 'item_id' AS column_name, count(*) FILTER (WHERE item_id IS NULL) AS failures FROM pos_items
  UNION ALL SELECT 'pos_documents', 'document_id', count(*) FILTER (WHERE document_id IS NULL) FROM pos_documents
  UNION ALL SELECT 'pos_documents', 'recordingdate', count(*) FILTER (WHERE recordingdate IS NULL) FROM pos_documents
  UNION ALL SELECT 'documentlines', 'document_id', count(*) FILTER (WHERE document_id IS NULL) FROM documentlines
  UNION ALL SELECT 'documentlines', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM documentlines
  UNION ALL SELECT 'receiptlines', 'receipt_id', count(*) FILTER (WHERE receipt_id IS NULL) FROM receiptlines
  UNION ALL SELECT 'inventory', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM inventory
  UNION ALL SELECT 'employeesattendance', 'emplyee_id', count(*) FILTER (WHERE emplyee_id IS NULL) FROM employeesattendance
  UNION ALL SELECT 'employeesattendance', 'datesetting', count(*) FILTER (WHERE datesetting IS NULL) FROM employeesattendance
  UNION ALL SELECT 'employeesattendance', 'hourtime', count(*) FILTER (WHERE hourtime IS NULL) FROM employeesattendance
)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'pos_items' AS table_name, 'item_id' AS column_name, item_id AS value, count(*) AS n_records
FROM pos_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'pos_documents', 'document_id', document_id, count(*)
FROM pos_documents WHERE document_id IS NOT NULL GROUP BY document_id HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT 'documentlines' AS child_table, 'document_id' AS child_column, document_id AS value, count(*) AS n_records
FROM documentlines WHERE document_id IS NOT NULL AND document_id NOT IN (SELECT document_id FROM pos_documents WHERE document_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'receiptlines', 'receipt_id', receipt_id, count(*)
FROM receiptlines WHERE receipt_id IS NOT NULL AND receipt_id NOT IN (SELECT document_id FROM pos_documents WHERE document_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'documentlines', 'item_id', item_id, count(*)
FROM documentlines WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM pos_items) GROUP BY 3
UNION ALL
SELECT 'inventory', 'item_id', item_id, count(*)
FROM inventory WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM pos_items) GROUP BY 3
"""

ACCEPTED_VALUES_CHECK_SQL = _with("""
SELECT 'clean_payments' AS table_name, 'is_credit' AS column_name, CAST(is_credit AS VARCHAR) AS value, count(*) AS n_records
FROM clean_payments WHERE is_credit IS NOT NULL AND is_credit NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'sales_line_items', 'is_credit', CAST(is_credit AS VARCHAR), count(*)
FROM sales_line_items WHERE is_credit IS NOT NULL AND is_credit NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'sales_line_items', 'is_return', CAST(is_return AS VARCHAR), count(*)
FROM sales_line_items WHERE is_return IS NOT NULL AND is_return NOT IN (0, 1) GROUP BY 3
""")

SOURCE_DATA_TESTS_SQL = """
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM (
  SELECT table_name, column_name, 'not_null' AS rule, failures FROM (""" + NULL_CHECKS_SQL + """)
  UNION ALL SELECT 'pos_items', 'item_id', 'unique', count(*) FROM (SELECT item_id FROM pos_items WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'pos_documents', 'document_id', 'unique', count(*) FROM (SELECT document_id FROM pos_documents WHERE document_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT child_table, child_column, 'relationships', CAST(sum(n_records) AS BIGINT) FROM (""" + ORPHAN_KEYS_SQL + """) GROUP BY 1, 2
)
"""

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(sum(n) AS BIGINT) - count(*) AS extra_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in (
        "pos_documents", "documentlines", "receiptlines", "creditcardstypes", "pos_items",
        "itemtypes", "inventory", "employees", "employeesattendance", "fact_attendance_event",
    )
)

DATA_FRESHNESS_SQL = """
SELECT table_name, column_name, latest_date, CAST(DATE '2025-01-10' - latest_date AS INT) AS age_days,
       coalesce(DATE '2025-01-10' - latest_date > 2, true) AS is_stale
FROM (SELECT 'pos_documents' AS table_name, 'recordingdate' AS column_name, max(CAST(recordingdate AS DATE)) AS latest_date FROM pos_documents
      UNION ALL SELECT 'employeesattendance', 'datesetting', max(CAST(datesetting AS DATE)) FROM employeesattendance)
"""

RANGE_CHECKS_SQL = """
SELECT document_id, s__sequence, recordingdate, generaltotalincludevat, 'date_out_of_range' AS issue FROM pos_documents
WHERE CAST(recordingdate AS DATE) < DATE '2000-01-01' OR CAST(recordingdate AS DATE) > DATE '2025-01-10'
UNION ALL
SELECT document_id, s__sequence, recordingdate, generaltotalincludevat, 'amount_out_of_range' FROM pos_documents
WHERE abs(generaltotalincludevat) > 100000
"""

LATE_RECEIPTS_SQL = _with("""
SELECT * FROM (
  SELECT document_id, receipt_date, source_sequence,
         max(receipt_date) OVER (ORDER BY source_sequence RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_date
  FROM (SELECT DISTINCT document_id, receipt_date, source_sequence FROM clean_documents WHERE receipt_date IS NOT NULL)
) q
WHERE max_prior_date > receipt_date
""").replace("SELECT * FROM (\n  SELECT document_id", "SELECT document_id, receipt_date, source_sequence, max_prior_date, CAST(max_prior_date - receipt_date AS INT) AS lateness_days FROM (\n  SELECT document_id")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "pos_documents", "documentlines", "receiptlines", "creditcardstypes", "pos_items",
        "itemtypes", "inventory", "employees", "employeesattendance", "fact_attendance_event",
    )
)

TABLE_PREVIEW_SQL = "SELECT * FROM pos_items ORDER BY item_id LIMIT 5"

SHOPPER_CTES = """
, first_headers AS (
    SELECT document_id, arg_min(receipt_date, source_sequence) AS receipt_date, arg_min(total, source_sequence) AS total
    FROM (SELECT document_id, source_sequence, {'d': receipt_date} AS receipt_date, {'t': total_amount_inc_vat} AS total FROM clean_documents)
    GROUP BY document_id
), headers AS (
    SELECT document_id, receipt_date.d AS receipt_date, total.t AS total FROM first_headers
), beside AS (
    SELECT DISTINCT document_id, store_id, member_id FROM documents_continue
), shopper_receipts AS (
    SELECT document_id, member_id, receipt_date, total FROM headers JOIN beside USING (document_id)
    WHERE member_id IS NOT NULL AND receipt_date IS NOT NULL AND total > 0
)
"""

CUSTOMER_SEGMENTATION_SQL = _with(SHOPPER_CTES + """
, shoppers AS (
    SELECT member_id, max(receipt_date) AS last_purchase, count(*) AS receipts, sum(total) AS spend, min(receipt_date) AS first_purchase,
           (SELECT max(receipt_date) FROM shopper_receipts) AS as_of
    FROM shopper_receipts GROUP BY member_id
), early AS (
    SELECT s.*, CASE WHEN m.cardkind = 2 THEN 'guest_card' WHEN as_of - last_purchase > 180 THEN 'lost'
                     WHEN as_of - last_purchase > 60 THEN 'at_risk' WHEN as_of - first_purchase <= 60 THEN 'new' END AS segment
    FROM shoppers s LEFT JOIN members m ON m.member_id = s.member_id
)
SELECT member_id, last_purchase, receipts, spend, segment FROM early WHERE segment IS NOT NULL
UNION ALL
SELECT member_id, last_purchase, receipts, spend,
       CASE WHEN (rank() OVER (ORDER BY spend DESC) - 1) * 5 < count(*) OVER () THEN 'top' ELSE 'regular' END
FROM early WHERE segment IS NULL
""")

MEMBER_RETENTION_COHORTS_SQL = _with(SHOPPER_CTES + """
, cohort AS (
    SELECT member_id, date_trunc('month', joindate) AS joined FROM members WHERE joindate IS NOT NULL AND cardkind IS DISTINCT FROM 2
)
SELECT strftime(joined, '%Y-%m') AS cohort, CAST(date_diff('month', joined, receipt_date) AS INT) AS months_since,
       any_value(size) AS members, count(DISTINCT member_id) AS active_members,
       count(DISTINCT member_id) / any_value(size) AS retention, sum(total) AS sales_amount
FROM shopper_receipts JOIN cohort USING (member_id) JOIN (SELECT joined, count(*) AS size FROM cohort GROUP BY joined) USING (joined)
WHERE date_diff('month', joined, receipt_date) >= 0
GROUP BY 1, 2
""")

BASKET_AFFINITY_SQL = _with("""
, bought AS (
    SELECT DISTINCT document_id, item_id FROM sales_line_items WHERE is_return = 0
), support AS (
    SELECT item_id, count(*) AS n, (SELECT count(DISTINCT document_id) FROM bought) AS all_baskets FROM bought GROUP BY item_id
), pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets
    FROM bought a JOIN bought b ON a.document_id = b.document_id AND a.item_id < b.item_id GROUP BY 1, 2
)
SELECT item_a, item_b, baskets, a.n AS baskets_a, b.n AS baskets_b, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       CAST(baskets AS DOUBLE) * a.all_baskets / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN support a ON a.item_id = item_a JOIN support b ON b.item_id = item_b
WHERE baskets * 2000 >= a.all_baskets
""")

RECOVER_LINE_ITEMS_SQL = """
WITH names AS (
    SELECT name, count(*) AS n, max(item_id) AS item
    FROM (SELECT item_id, trim(regexp_replace(lower(itemdesc), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS name FROM pos_items) WHERE name <> '' GROUP BY name
)
SELECT l.*, coalesce(n, 0) AS matches, CASE WHEN n = 1 THEN item END AS recovered_item_id
FROM documentlines l LEFT JOIN names ON name = trim(regexp_replace(lower(details), '[ \\t\\r\\n]+', ' ', 'g'), ' ')
WHERE l.item_id IS NULL OR NOT EXISTS (SELECT 1 FROM pos_items i WHERE i.item_id = l.item_id)
"""

TILL_CLOSING_SQL = _with(SHOPPER_CTES + """
, receipts AS (
    SELECT h.document_id, receipt_date, store_id, total, document_id IN (SELECT receipt_id FROM receiptlines_continue WHERE receipt_id IS NOT NULL) AS paid
    FROM headers h LEFT JOIN beside USING (document_id)
), entries AS (
    SELECT receipt_date AS sale_date, store_id, 1 AS receipt, CASE WHEN paid THEN 0 ELSE 1 END AS unpaid, total, NULL AS kind, NULL AS amount FROM receipts
    UNION ALL
    SELECT receipt_date, store_id, 0, 0, NULL, coalesce(paymenttype, 0), CAST(amount AS DECIMAL(18,2))
    FROM receiptlines_continue LEFT JOIN receipts ON document_id = receipt_id
)
SELECT sale_date, store_id, CAST(sum(receipt) AS BIGINT) AS receipts, CAST(sum(unpaid) AS BIGINT) AS unpaid_receipts, coalesce(sum(total), 0) AS receipts_total,
       coalesce(sum(amount) FILTER (kind = 1), 0) AS cash_amount, coalesce(sum(amount) FILTER (kind = 2), 0) AS cheque_amount,
       coalesce(sum(amount) FILTER (kind = 3), 0) AS credit_amount, coalesce(sum(amount) FILTER (kind = 4), 0) AS voucher_amount,
       coalesce(sum(amount) FILTER (kind NOT IN (1, 2, 3, 4)), 0) AS other_amount, coalesce(sum(total), 0) - coalesce(sum(amount), 0) AS difference
FROM entries GROUP BY ALL
""")

REGIONAL_WEEKLY_SUMMARY_SQL = _with(SHOPPER_CTES + """
, weekly AS (
    SELECT CAST(receipt_date - CAST(dayofweek(receipt_date) AS INT) AS DATE) AS week_start_date, store_id,
           sum(line_total_inc_vat) AS sales_amount, count(DISTINCT s.document_id) AS tickets
    FROM sales_line_items s LEFT JOIN beside b ON b.document_id = s.document_id WHERE receipt_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, CAST(w.sales_amount AS DOUBLE) * 100 / nullif(CAST(sum(w.sales_amount) OVER (PARTITION BY w.week_start_date) AS DOUBLE), 0) AS share_pct,
       CAST(row_number() OVER (PARTITION BY w.week_start_date ORDER BY w.sales_amount DESC NULLS LAST, w.store_id NULLS LAST) AS INT) AS sales_rank,
       CASE WHEN p.sales_amount > 0 THEN CAST(w.sales_amount - p.sales_amount AS DOUBLE) * 100 / CAST(p.sales_amount AS DOUBLE) END AS change_pct
FROM weekly w LEFT JOIN weekly p ON p.week_start_date = w.week_start_date - 7 AND p.store_id IS NOT DISTINCT FROM w.store_id
""")
