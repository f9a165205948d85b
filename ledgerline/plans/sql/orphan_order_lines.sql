-- Sales orders with items naming a missing quotation, with orphan and direct item counts.
SELECT name, docstatus,
       count(*) FILTER (WHERE it.prevdoc_docname IS NOT NULL AND it.prevdoc_docname NOT IN (SELECT name FROM quotation))::BIGINT AS n_orphan_items,
       count(*) FILTER (WHERE it.prevdoc_docname IS NULL)::BIGINT AS n_direct_items
FROM (SELECT name, docstatus, unnest(items) AS it FROM sales_order) s
GROUP BY name, docstatus
HAVING count(*) FILTER (WHERE it.prevdoc_docname IS NOT NULL AND it.prevdoc_docname NOT IN (SELECT name FROM quotation)) > 0
