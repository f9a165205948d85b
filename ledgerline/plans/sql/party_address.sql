-- First linked address of each invoice's company and customer, '-' when missing.
WITH links AS (
    SELECT a.name AS parent, unnest(a.links, recursive := true) FROM address a
), firsts AS (
    SELECT link_doctype, link_name, min(parent) AS parent FROM links GROUP BY 1, 2
), sides AS (
    SELECT name, 'company' AS side, 'Company' AS link_doctype, company AS link_name FROM sales_invoice
    UNION ALL
    SELECT name, 'customer', 'Customer', customer_name FROM sales_invoice
)
SELECT s.name, s.side,
       coalesce(nullif(a.address_line1, ''), '-') AS address_line1,
       coalesce(nullif(a.address_line2, ''), '-') AS address_line2,
       coalesce(nullif(a.city, ''), '-') AS city,
       coalesce(nullif(a.country, ''), '-') AS country,
       coalesce(nullif(a.pincode, ''), '-') AS pincode
FROM sides s LEFT JOIN firsts f ON f.link_doctype = s.link_doctype AND f.link_name = s.link_name
LEFT JOIN address a ON a.name = f.parent
