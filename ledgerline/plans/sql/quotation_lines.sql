-- Quotation headers left-joined to their lines.
SELECT q.workflow_state AS quote_state, q.status AS quotation_status, q.transaction_date,
       q.name AS quotation_name, q.customer_name, q.selling_price_list AS price_list,
       qi.name AS line_name, qi.idx, qi.item_code, qi.item_group, qi.qty, qi.rate, qi.amount,
       qi.distributed_discount_amount AS discount, qi.net_rate, qi.net_amount,
       q.net_total AS quotation_net_total, qi.warehouse
FROM quotation q LEFT JOIN quotation_item qi ON qi.parent = q.name
