-- The twenty items with the largest quoted amount on submitted quotations.
WITH per_item AS (
    SELECT qi.item_code, sum(qi.amount) AS quoted_amount, count(*) AS n_lines
    FROM quotation_item qi JOIN quotation q ON q.name = qi.parent
    WHERE q.docstatus = 1 AND qi.item_code IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY quoted_amount DESC, item_code))::INT AS rank, item_code,
       quoted_amount::DECIMAL(28,2) AS quoted_amount, n_lines::BIGINT AS n_lines
FROM per_item ORDER BY quoted_amount DESC, item_code LIMIT 20
