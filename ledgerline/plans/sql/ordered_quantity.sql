-- Submitted order quantity per (quotation, item) for existing quotations.
SELECT it.prevdoc_docname AS quotation_name, it.item_code,
       CAST(SUM(it.qty) AS DECIMAL(28,3)) AS ordered_qty
FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
GROUP BY 1, 2
