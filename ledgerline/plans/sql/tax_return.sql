SELECT i.company, CAST(date_trunc('month', posting_date) AS DATE), currency, count(*),
  sum(CASE WHEN coalesce(total_taxes_and_charges, 0) <> 0 THEN net_total ELSE 0 END),
  sum(CASE WHEN coalesce(total_taxes_and_charges, 0) = 0 THEN net_total ELSE 0 END),
  sum(coalesce(total_taxes_and_charges, 0)),
  count(*) FILTER (coalesce(custom_company_registration, '') = '' OR coalesce(tax_id, '') = ''
    OR coalesce(custom_commercial_registration, '') = '' OR coalesce(custom_buyer_id, '') = '')
FROM sales_invoice i LEFT JOIN company c ON c.name = i.company
WHERE docstatus = 1 GROUP BY ALL
