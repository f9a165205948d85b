-- Quotations and orders of plain juniors with a Professional Service line, and the first such line.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
juniors AS (SELECT DISTINCT u FROM grants WHERE role = 'Junior Sales')
SELECT 'Quotation' AS doctype, q.name, q.owner, min(qi.idx)::INT AS first_idx
FROM quotation q JOIN quotation_item qi ON qi.parent = q.name
WHERE q.owner IN (SELECT u FROM juniors) AND qi.item_group = 'Professional Service'
GROUP BY q.name, q.owner
UNION ALL
SELECT 'Sales Order', s.name, s.owner, min(s.it.idx)::INT
FROM (SELECT name, owner, unnest(items) AS it FROM sales_order) s
WHERE s.owner IN (SELECT u FROM juniors) AND s.it.item_group = 'Professional Service'
GROUP BY s.name, s.owner
