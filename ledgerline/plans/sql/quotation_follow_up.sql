-- Quote-to-order report: every line of every quotation with the quantity
-- ordered from that quotation for its item, newest quotation first.
WITH ordered AS (
    SELECT it.prevdoc_docname AS quotation_name, it.item_code,
           CAST(SUM(it.qty) AS DECIMAL(28,3)) AS ordered_qty
    FROM (SELECT UNNEST(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IN (SELECT name FROM quotation)
    GROUP BY 1, 2
), rows AS (
    SELECT q.workflow_state AS quote_state, q.status AS quotation_status, q.transaction_date,
           q.name AS quotation_name, q.customer_name, q.selling_price_list AS price_list,
           qi.name AS line_name, qi.idx, qi.item_code, qi.item_group, qi.qty, qi.rate, qi.amount,
           qi.distributed_discount_amount AS discount, qi.net_rate, qi.net_amount,
           q.net_total, qi.warehouse
    FROM quotation q LEFT JOIN quotation_item qi ON qi.parent = q.name
)
SELECT quote_state, quotation_status, transaction_date, r.quotation_name, customer_name, price_list,
       r.item_code, item_group, qty, rate, amount, discount, net_rate, net_amount,
       CASE WHEN ROW_NUMBER() OVER (PARTITION BY r.quotation_name ORDER BY idx NULLS FIRST, line_name NULLS FIRST) = 1
            THEN net_total END AS quotation_net_total,
       warehouse, COALESCE(o.ordered_qty, 0) AS ordered_qty
FROM rows r
LEFT JOIN ordered o ON o.quotation_name = r.quotation_name AND o.item_code IS NOT DISTINCT FROM r.item_code
ORDER BY transaction_date DESC, r.quotation_name, idx NULLS FIRST
