-- Quotations and orders each restricted user owns.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
restr AS (SELECT u FROM grants GROUP BY u HAVING bool_or(role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH', 'Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH')) AND u <> 'Administrator')
SELECT r.u AS "user", 'Quotation' AS doctype, d.name FROM restr r JOIN quotation d ON d.owner = r.u
UNION ALL
SELECT r.u, 'Sales Order', d.name FROM restr r JOIN sales_order d ON d.owner = r.u
