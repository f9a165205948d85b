WITH restricted AS (
  SELECT DISTINCT parent AS "user" FROM has_role
  WHERE parenttype = 'User' AND parent <> 'Administrator'
    AND role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH',
                 'Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH')
)
SELECT "user",
  (SELECT count(*) FROM customer_master c WHERE c.owner = r."user" OR c.account_manager = r."user") AS n_customers,
  (SELECT count(*) FROM quotation q WHERE q.owner = r."user") AS n_quotations,
  (SELECT count(*) FROM sales_order o WHERE o.owner = r."user") AS n_orders
FROM restricted r
