-- Outstanding quantity and value of open submitted quotation lines.
WITH ordered AS (
    SELECT it.prevdoc_docname AS quotation_name, it.item_code, SUM(it.qty) AS ordered_qty
    FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
    GROUP BY 1, 2
),
lines AS (
    SELECT DISTINCT qi.parent AS quotation_name, qi.name AS line_name, qi.idx, qi.item_code, qi.qty, qi.rate
    FROM quotation_item qi JOIN quotation q ON q.name = qi.parent
    WHERE q.docstatus = 1 AND q.status IN ('Open', 'Partially Ordered')
), used AS (
    SELECT *, coalesce(sum(qty) OVER (PARTITION BY quotation_name, item_code ORDER BY idx, line_name
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used_before
    FROM lines
), r AS (
    SELECT u.*, greatest(u.qty - greatest(coalesce(o.ordered_qty, 0) - u.used_before, 0), 0) AS outstanding_qty
    FROM used u LEFT JOIN ordered o ON o.quotation_name = u.quotation_name AND o.item_code IS NOT DISTINCT FROM u.item_code
)
SELECT quotation_name, line_name, item_code, outstanding_qty::DECIMAL(28,3) AS outstanding_qty,
       round(outstanding_qty * rate, 2)::DECIMAL(38,2) AS outstanding_amount
FROM r WHERE outstanding_qty > 0
