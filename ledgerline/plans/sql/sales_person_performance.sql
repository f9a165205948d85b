-- Submitted quotation value credited to sales persons by team share, per month.
WITH shares AS (
    SELECT c.name AS party_name, st.sales_person, sum(st.allocated_percentage::DECIMAL(9,4) * 0.01::DECIMAL(3,2)) AS share
    FROM (SELECT name, unnest(sales_team) AS st FROM customer_master) c
    WHERE st.sales_person IS NOT NULL
    GROUP BY 1, 2
), ordered AS (
    SELECT DISTINCT it.prevdoc_docname AS name
    FROM (SELECT unnest(items) AS it FROM sales_order WHERE docstatus = 1) s
    WHERE it.prevdoc_docname IS NOT NULL
), credited AS (
    SELECT s.sales_person, date_trunc('month', q.transaction_date)::DATE AS month,
           coalesce(q.base_grand_total, 0) * s.share AS credit, q.name IN (SELECT name FROM ordered) AS is_ordered
    FROM quotation q JOIN shares s ON s.party_name = q.party_name
    WHERE q.docstatus = 1
)
SELECT sales_person, month, count(*)::BIGINT AS n_quotations,
       sum(credit)::DECIMAL(28,2) AS credited_value,
       coalesce(sum(credit) FILTER (WHERE is_ordered), 0)::DECIMAL(28,2) AS credited_ordered_value
FROM credited GROUP BY 1, 2
