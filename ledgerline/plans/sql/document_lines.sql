-- Printable percentage, discount and amount texts of every invoice line.
SELECT s.name, s.it.idx,
       CASE WHEN coalesce(s.it.discount_amount <> 0, false)
            THEN coalesce(s.it.discount_percentage, 0)::DECIMAL(38,2)::VARCHAR || '%' ELSE '0%' END AS pct_text,
       CASE WHEN coalesce(s.it.discount_amount <> 0, false)
            THEN s.it.discount_amount::DECIMAL(38,2)::VARCHAR ELSE '0.00 ' || coalesce(s.currency, '') END AS discount_text,
       s.it.amount::DECIMAL(38,2)::VARCHAR AS amount_text
FROM (SELECT name, currency, unnest(items) AS it FROM sales_invoice) s
