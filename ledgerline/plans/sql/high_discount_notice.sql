-- Quotations with an additional discount percentage above 5.
WITH x AS (SELECT 1)
SELECT name, owner, additional_discount_percentage FROM quotation WHERE coalesce(additional_discount_percentage, 0) > 5
