-- Rows accepted and quarantined per table and reason when loading the raw sales tables.
SELECT table_name, CASE WHEN reason = 'ok' THEN 'accepted' ELSE 'quarantined' END AS outcome, reason, n::BIGINT AS n_rows
FROM (
SELECT 'quotation' AS table_name, reason, sum(n) AS n FROM (
    SELECT CASE WHEN name IS NULL THEN 'null_key' WHEN false THEN 'orphan_line'
                WHEN NOT coalesce(docstatus IN (0, 1, 2), false) THEN 'bad_docstatus' ELSE 'ok' END AS reason, 1 AS n
    FROM (SELECT *, count(*) AS _c FROM quotation GROUP BY ALL) g
    UNION ALL
    SELECT CASE WHEN name IS NULL THEN 'null_key' ELSE 'duplicate' END, _c - 1
    FROM (SELECT *, count(*) AS _c FROM quotation GROUP BY ALL) g WHERE _c > 1
) x GROUP BY reason
UNION ALL
SELECT 'quotation_item' AS table_name, reason, sum(n) AS n FROM (
    SELECT CASE WHEN parent IS NULL THEN 'null_key' WHEN parent NOT IN (SELECT name FROM quotation) THEN 'orphan_line'
                WHEN false THEN 'bad_docstatus' ELSE 'ok' END AS reason, 1 AS n
    FROM (SELECT *, count(*) AS _c FROM quotation_item GROUP BY ALL) g
    UNION ALL
    SELECT CASE WHEN parent IS NULL THEN 'null_key' ELSE 'duplicate' END, _c - 1
    FROM (SELECT *, count(*) AS _c FROM quotation_item GROUP BY ALL) g WHERE _c > 1
) x GROUP BY reason
UNION ALL
SELECT 'sales_order' AS table_name, reason, sum(n) AS n FROM (
    SELECT CASE WHEN name IS NULL THEN 'null_key' WHEN false THEN 'orphan_line'
                WHEN NOT coalesce(docstatus IN (0, 1, 2), false) THEN 'bad_docstatus' ELSE 'ok' END AS reason, 1 AS n
    FROM (SELECT *, count(*) AS _c FROM sales_order GROUP BY ALL) g
    UNION ALL
    SELECT CASE WHEN name IS NULL THEN 'null_key' ELSE 'duplicate' END, _c - 1
    FROM (SELECT *, count(*) AS _c FROM sales_order GROUP BY ALL) g WHERE _c > 1
) x GROUP BY reason
UNION ALL
SELECT 'sales_invoice' AS table_name, reason, sum(n) AS n FROM (
    SELECT CASE WHEN name IS NULL THEN 'null_key' WHEN false THEN 'orphan_line'
                WHEN NOT coalesce(docstatus IN (0, 1, 2), false) THEN 'bad_docstatus' ELSE 'ok' END AS reason, 1 AS n
    FROM (SELECT *, count(*) AS _c FROM sales_invoice GROUP BY ALL) g
    UNION ALL
    SELECT CASE WHEN name IS NULL THEN 'null_key' ELSE 'duplicate' END, _c - 1
    FROM (SELECT *, count(*) AS _c FROM sales_invoice GROUP BY ALL) g WHERE _c > 1
) x GROUP BY reason
UNION ALL
SELECT 'doc_save' AS table_name, reason, sum(n) AS n FROM (
    SELECT CASE WHEN event_id IS NULL THEN 'null_key' WHEN false THEN 'orphan_line'
                WHEN NOT coalesce(docstatus IN (0, 1, 2), false) THEN 'bad_docstatus' ELSE 'ok' END AS reason, 1 AS n
    FROM (SELECT *, count(*) AS _c FROM doc_save GROUP BY ALL) g
    UNION ALL
    SELECT CASE WHEN event_id IS NULL THEN 'null_key' ELSE 'duplicate' END, _c - 1
    FROM (SELECT *, count(*) AS _c FROM doc_save GROUP BY ALL) g WHERE _c > 1
) x GROUP BY reason
) s
