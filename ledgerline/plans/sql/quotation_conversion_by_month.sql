-- Quoted versus ordered quantity and value per company and month.
WITH ordered AS (
    SELECT it.prevdoc_docname AS quotation_name, it.item_code, SUM(it.qty) AS ordered_qty
    FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
    GROUP BY 1, 2
),
l AS (
    SELECT q.company, date_trunc('month', q.transaction_date)::DATE AS month, q.name AS quotation_name, qi.item_code, qi.qty, qi.amount
    FROM quotation q JOIN quotation_item qi ON qi.parent = q.name WHERE q.docstatus = 1
), pairs AS (
    SELECT DISTINCT company, month, l.quotation_name, l.item_code, coalesce(o.ordered_qty, 0) AS ordered_qty
    FROM l LEFT JOIN ordered o ON o.quotation_name = l.quotation_name AND o.item_code IS NOT DISTINCT FROM l.item_code
), quoted AS (
    SELECT company, month, count(DISTINCT quotation_name) AS n_quotations, sum(qty) AS quoted_qty, sum(amount) AS quoted_amount
    FROM l GROUP BY 1, 2
)
SELECT q.company, q.month, q.n_quotations, q.quoted_qty::DECIMAL(28,3) AS quoted_qty, q.quoted_amount::DECIMAL(28,2) AS quoted_amount,
       p.ordered_qty::DECIMAL(28,3) AS ordered_qty,
       CASE WHEN q.quoted_qty <> 0 THEN p.ordered_qty::DOUBLE / q.quoted_qty::DOUBLE END AS fill_ratio
FROM quoted q JOIN (SELECT company, month, sum(ordered_qty) AS ordered_qty FROM pairs GROUP BY 1, 2) p USING (company, month)
