WITH line AS (SELECT DISTINCT ON (name) name, parent, item_code FROM quotation_item),
refs AS (
  SELECT 'quotation.party_name' AS link, 'customer_master' AS target, party_name AS value FROM quotation
  UNION ALL
  SELECT 'quotation.account_manager' AS link, 'employee' AS target, account_manager AS value FROM quotation
  UNION ALL
  SELECT 'quotation.company' AS link, 'company' AS target, company AS value FROM quotation
  UNION ALL
  SELECT 'quotation_item.parent' AS link, 'quotation' AS target, parent AS value FROM line
  UNION ALL
  SELECT 'quotation_item.item_code' AS link, 'item_master' AS target, item_code AS value FROM line
  UNION ALL
  SELECT 'sales_order.customer' AS link, 'customer_master' AS target, customer AS value FROM sales_order
  UNION ALL
  SELECT 'sales_order.account_manager' AS link, 'employee' AS target, account_manager AS value FROM sales_order
  UNION ALL
  SELECT 'sales_order.company' AS link, 'company' AS target, company AS value FROM sales_order
  UNION ALL
  SELECT 'sales_order.items.prevdoc_docname', 'quotation', i.prevdoc_docname FROM (SELECT unnest(items) AS i FROM sales_order)
  UNION ALL
  SELECT 'sales_order.items.item_code', 'item_master', i.item_code FROM (SELECT unnest(items) AS i FROM sales_order)
  UNION ALL
  SELECT 'sales_invoice.customer' AS link, 'customer_master' AS target, customer AS value FROM sales_invoice
  UNION ALL
  SELECT 'sales_invoice.customer_address' AS link, 'address' AS target, customer_address AS value FROM sales_invoice
  UNION ALL
  SELECT 'sales_invoice.shipping_address_name' AS link, 'address' AS target, shipping_address_name AS value FROM sales_invoice
  UNION ALL
  SELECT 'sales_invoice.company_address' AS link, 'address' AS target, company_address AS value FROM sales_invoice
  UNION ALL
  SELECT 'sales_invoice.company' AS link, 'company' AS target, company AS value FROM sales_invoice
  UNION ALL
  SELECT 'sales_invoice.items.item_code', 'item_master', i.item_code FROM (SELECT unnest(items) AS i FROM sales_invoice)
  UNION ALL
  SELECT 'employee.reports_to' AS link, 'employee' AS target, reports_to AS value FROM employee
  UNION ALL
  SELECT 'employee.company' AS link, 'company' AS target, company AS value FROM employee
  UNION ALL
  SELECT 'customer_master.sales_team.sales_person', 'sales person', i.sales_person FROM (SELECT unnest(sales_team) AS i FROM customer_master)
), names AS (
  SELECT 'quotation' AS target, name AS value FROM quotation
  UNION ALL
  SELECT 'customer_master' AS target, name AS value FROM customer_master
  UNION ALL
  SELECT 'employee' AS target, name AS value FROM employee
  UNION ALL
  SELECT 'item_master' AS target, name AS value FROM item_master
  UNION ALL
  SELECT 'address' AS target, name AS value FROM address
  UNION ALL
  SELECT 'company' AS target, name AS value FROM company
  UNION ALL
  SELECT 'sales person', sales_person FROM employee
)
SELECT link, value AS missing_value, count(*) AS n_uses
FROM refs r WHERE value <> '' AND NOT EXISTS (SELECT 1 FROM names n WHERE n.target = r.target AND n.value = r.value)
GROUP BY link, value
