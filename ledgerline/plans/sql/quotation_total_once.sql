-- Header net total on each quotation's first line only.
SELECT q.name AS quotation_name, qi.name AS line_name, qi.idx,
       CASE WHEN ROW_NUMBER() OVER (PARTITION BY q.name ORDER BY qi.idx NULLS FIRST, qi.name NULLS FIRST) = 1
            THEN q.net_total END AS quotation_net_total
FROM quotation q LEFT JOIN quotation_item qi ON qi.parent = q.name
