-- Submitted quotations of one company.
SELECT name, customer_name, grand_total FROM quotation
WHERE company = 'Dune Mesh Systems Co.' AND docstatus = 1
