-- Monthly count per company of quotations the blocked-item rule rejects, and their blocked lines.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
juniors AS (SELECT DISTINCT u FROM grants WHERE role = 'Junior Sales')
SELECT q.company, date_trunc('month', q.transaction_date)::DATE AS month,
       count(DISTINCT q.name) AS n_rejected, count(*) AS n_blocked_lines
FROM quotation q JOIN quotation_item qi ON qi.parent = q.name
WHERE q.owner IN (SELECT u FROM juniors) AND qi.item_group = 'Professional Service'
GROUP BY 1, 2
