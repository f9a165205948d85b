-- Each report line with the full ordered sum of its (quotation, item) pair.
WITH ordered AS (
    SELECT it.prevdoc_docname AS quotation_name, it.item_code, SUM(it.qty) AS ordered_qty
    FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
    GROUP BY 1, 2
)
SELECT q.name AS quotation_name, qi.name AS line_name, qi.item_code,
       CAST(COALESCE(o.ordered_qty, 0) AS DECIMAL(28,3)) AS ordered_qty
FROM quotation q LEFT JOIN quotation_item qi ON qi.parent = q.name
LEFT JOIN ordered o ON o.quotation_name = q.name AND o.item_code IS NOT DISTINCT FROM qi.item_code
