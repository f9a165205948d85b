-- Line number, unit, contact fallbacks and optional totals of every invoice line.
SELECT s.name,
       row_number() OVER (PARTITION BY s.name ORDER BY s.it.idx, s.it.item_code, s.it.item_name, s.it.description,
                          s.it.qty, s.it.uom, s.it.stock_uom, s.it.rate)::INT AS line_no,
       CASE WHEN nullif(s.it.uom, '') IS NULL THEN s.it.stock_uom ELSE s.it.uom END AS unit,
       nullif(s.contact_email, '') AS contact_email,
       coalesce(nullif(s.contact_mobile, ''), nullif(s.phone, '')) AS contact_phone,
       coalesce(nullif(s.customer_address, ''), nullif(s.shipping_address_name, '')) AS address_name,
       CASE WHEN s.discount_amount <> 0 THEN s.discount_amount END AS discount_shown,
       CASE WHEN s.total_taxes_and_charges <> 0 THEN s.total_taxes_and_charges END AS tax_shown,
       CASE WHEN nullif(s.remarks, '') <> 'No Remarks' THEN s.remarks END AS notes
FROM (SELECT *, unnest(items) AS it FROM sales_invoice) s
