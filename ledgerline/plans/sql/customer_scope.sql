-- Customers each restricted user owns or manages.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
restr AS (SELECT u FROM grants GROUP BY u HAVING bool_or(role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH', 'Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH')) AND u <> 'Administrator')
SELECT DISTINCT r.u AS "user", c.name AS customer FROM restr r JOIN customer_master c ON c.owner = r.u OR c.account_manager = r.u
