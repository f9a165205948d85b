WITH RECURSIVE leaver AS (
  SELECT user_id AS old_owner, min(name) AS name FROM employee
  WHERE user_id <> '' GROUP BY user_id HAVING bool_and(status = 'Left')
), walk AS (
  SELECT l.old_owner, e.reports_to AS up, [e.name] AS seen, CAST(NULL AS VARCHAR) AS heir
  FROM leaver l JOIN employee e USING (name)
  UNION ALL
  SELECT w.old_owner, e.reports_to, list_append(w.seen, e.name),
         CASE WHEN e.status = 'Active' AND e.user_id <> '' THEN e.user_id END
  FROM walk w JOIN employee e ON e.name = w.up
  WHERE w.heir IS NULL AND NOT list_contains(w.seen, e.name)
), heirs AS (SELECT old_owner, max(heir) AS new_owner FROM walk GROUP BY old_owner),
docs AS (
  SELECT 'Customer' AS doctype, name, owner FROM customer_master
  UNION ALL SELECT 'Quotation', name, owner FROM quotation
  UNION ALL SELECT 'Sales Order', name, owner FROM sales_order
)
SELECT doctype, name, old_owner, new_owner FROM docs JOIN heirs ON owner = old_owner
