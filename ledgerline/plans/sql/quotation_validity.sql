-- Unsaved drafts restart on 2026-12-31 with seven days of validity.
WITH x AS (SELECT 1)
SELECT name,
       CASE WHEN coalesce(workflow_state = 'Draft' AND docstatus = 0, false) THEN DATE '2026-12-31' ELSE transaction_date END AS transaction_date,
       CASE WHEN coalesce(workflow_state = 'Draft' AND docstatus = 0, false) THEN DATE '2027-01-07' ELSE valid_till END AS valid_till,
       coalesce(workflow_state = 'Draft' AND docstatus = 0, false) AS changed
FROM quotation
