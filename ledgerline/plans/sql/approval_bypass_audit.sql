WITH lim AS (
  SELECT parent AS owner,
    CASE WHEN bool_or(role IN ('Sales Master Manager', 'Sales Manager', 'Product Manager', 'CEO')) THEN NULL
         WHEN bool_or(role = 'Junior Sales') THEN 75000.00 WHEN bool_or(role = 'Senior Sales') THEN 150000.00 END AS approval_limit
  FROM has_role WHERE parenttype = 'User' GROUP BY parent
), saves AS (
  SELECT docname, count(DISTINCT event_id) AS n_saves, coalesce(bool_or(workflow_state = 'Pending Approval'), false) AS pending
  FROM doc_save WHERE doctype = 'Quotation' GROUP BY docname
)
SELECT q.name, q.owner, approval_limit, base_grand_total, base_grand_total - approval_limit, coalesce(n_saves, 0)
FROM quotation q JOIN lim ON q.owner = lim.owner LEFT JOIN saves ON docname = q.name
WHERE docstatus = 1 AND base_grand_total > approval_limit
  AND coalesce(workflow_state, '') <> 'Pending Approval' AND NOT coalesce(pending, false)
