-- Quotation and item pairs ordered beyond the quantity quoted.
WITH ordered AS (
    SELECT it.prevdoc_docname AS quotation_name, it.item_code, SUM(it.qty) AS ordered_qty
    FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
    GROUP BY 1, 2
),
quoted AS (
    SELECT parent AS quotation_name, item_code, sum(qty) AS quoted_qty
    FROM (SELECT DISTINCT * FROM quotation_item) qi WHERE parent IN (SELECT name FROM quotation) GROUP BY 1, 2
)
SELECT q.quotation_name, q.item_code, q.quoted_qty::DECIMAL(28,3) AS quoted_qty, coalesce(o.ordered_qty, 0)::DECIMAL(28,3) AS ordered_qty,
       (coalesce(o.ordered_qty, 0) - q.quoted_qty)::DECIMAL(28,3) AS excess_qty
FROM quoted q LEFT JOIN ordered o ON o.quotation_name = q.quotation_name AND o.item_code IS NOT DISTINCT FROM q.item_code
WHERE coalesce(o.ordered_qty, 0) > q.quoted_qty
