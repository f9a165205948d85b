-- Open submitted quotations past validity on 2026-12-31, per company and owner.
SELECT company, owner, count(*)::BIGINT AS n_overdue,
       coalesce(sum(base_grand_total), 0)::DECIMAL(28,2) AS overdue_value,
       max(DATE '2026-12-31' - valid_till)::INT AS max_days_overdue
FROM quotation
WHERE docstatus = 1 AND status IN ('Open', 'Partially Ordered') AND valid_till < DATE '2026-12-31'
GROUP BY company, owner
