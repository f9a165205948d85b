-- Report rows in workflow state 'Approved Sales Manager', status 'Ordered' and
-- warehouse 'Stores - DMS'.
SELECT q.name AS quotation_name, qi.name AS line_name, qi.idx
FROM quotation q LEFT JOIN quotation_item qi ON qi.parent = q.name
WHERE q.workflow_state = 'Approved Sales Manager' AND q.status = 'Ordered'
  AND qi.warehouse = 'Stores - DMS'
