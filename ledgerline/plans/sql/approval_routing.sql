-- Drafts above the owner's approval limit go to Pending Approval.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
lim AS (
    SELECT u, CASE WHEN bool_or(role IN ('Sales Master Manager', 'Sales Manager', 'Product Manager', 'CEO')) THEN NULL
                   WHEN bool_or(role = 'Junior Sales') THEN 75000
                   WHEN bool_or(role = 'Senior Sales') THEN 150000 END::DECIMAL(18,2) AS approval_limit
    FROM grants GROUP BY u
),
r AS (
    SELECT q.name, q.owner, l.approval_limit, q.workflow_state, q.docstatus,
           coalesce(q.workflow_state = 'Draft' AND l.approval_limit IS NOT NULL AND coalesce(q.base_grand_total, 0) > l.approval_limit, false) AS routed
    FROM quotation q LEFT JOIN lim l ON l.u = q.owner
)
SELECT name, owner, approval_limit, routed,
       CASE WHEN routed THEN 'Pending Approval' ELSE workflow_state END AS new_workflow_state,
       (CASE WHEN routed THEN 0 ELSE docstatus END)::INT AS new_docstatus
FROM r
