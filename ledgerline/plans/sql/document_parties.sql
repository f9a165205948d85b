-- Seller and buyer ids, purchase order and dates of each invoice, '-' when missing.
SELECT i.name,
       coalesce(nullif(c.custom_company_registration, ''), '-') AS seller_registration,
       coalesce(nullif(c.tax_id, ''), '-') AS seller_tax_id,
       coalesce(nullif(i.custom_commercial_registration, ''), '-') AS buyer_registration,
       coalesce(nullif(i.custom_buyer_id, ''), '-') AS buyer_id,
       coalesce(nullif(i.po_no, ''), '-') AS po_no,
       coalesce(strftime(i.posting_date, '%Y-%m-%d'), '-') AS posting_date_text,
       coalesce(strftime(i.po_date, '%Y-%m-%d'), '-') AS po_date_text
FROM sales_invoice i LEFT JOIN company c ON c.name = i.company
