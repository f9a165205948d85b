-- Quotations waiting in Pending Approval per company, with value and age on 2026-12-31.
SELECT company, workflow_state, count(*)::BIGINT AS n_waiting,
       coalesce(sum(base_grand_total), 0)::DECIMAL(28,2) AS waiting_value,
       max(DATE '2026-12-31' - transaction_date)::INT AS oldest_days,
       avg(DATE '2026-12-31' - transaction_date)::DOUBLE AS mean_days
FROM quotation WHERE workflow_state = 'Pending Approval'
GROUP BY company, workflow_state
