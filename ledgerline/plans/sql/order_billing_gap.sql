WITH o AS (
  SELECT company, customer, i.item_code, sum(coalesce(i.qty, 0)) AS qty
  FROM (SELECT company, customer, unnest(items) AS i FROM sales_order WHERE docstatus = 1) GROUP BY ALL
), v AS (
  SELECT company, customer, i.item_code, sum(coalesce(i.qty, 0)) AS qty
  FROM (SELECT company, customer, unnest(items) AS i FROM sales_invoice WHERE docstatus = 1) GROUP BY ALL
)
SELECT coalesce(o.company, v.company), coalesce(o.customer, v.customer), coalesce(o.item_code, v.item_code),
  coalesce(o.qty, 0), coalesce(v.qty, 0),
  greatest(coalesce(o.qty, 0) - coalesce(v.qty, 0), 0), greatest(coalesce(v.qty, 0) - coalesce(o.qty, 0), 0)
FROM o FULL JOIN v ON o.company = v.company AND o.customer = v.customer AND o.item_code IS NOT DISTINCT FROM v.item_code
