-- Quotation access verdicts for every panel viewer, quotation and action.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
vroles AS (
    SELECT p.viewer,
           coalesce(bool_or(g.role IN ('Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')), false) AS network,
           coalesce(bool_or(g.role = 'CEO'), false) AS ceo,
           coalesce(bool_or(g.role = 'Administrator'), false) AS admin_role,
           coalesce(bool_or(g.role IN ('Sales Master Manager - Network', 'Sales Manager - Network')), false) AS net_manager,
           coalesce(bool_or(g.role = 'Product MGR - Network'), false) AS net_product,
           coalesce(bool_or(g.role = 'Sales Coordinator - Network DEPT'), false) AS net_coordinator,
           coalesce(bool_or(g.role IN ('Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')), false) AS net_field
    FROM panel p LEFT JOIN grants g ON g.u = p.viewer GROUP BY p.viewer
),
walk AS (
    WITH RECURSIVE w(start, node, node_user, parent, path, cont) AS (
        SELECT e.name, p.name, p.user_id, p.reports_to, [e.name, p.name],
               p.user_id IS NOT NULL AND p.name <> e.name
        FROM employee e JOIN employee p ON p.name = e.reports_to
        UNION ALL
        SELECT w.start, p.name, p.user_id, p.reports_to, list_append(w.path, p.name),
               p.user_id IS NOT NULL AND NOT list_contains(w.path, p.name)
        FROM w JOIN employee p ON p.name = w.parent
        WHERE w.cont
    ) SELECT * FROM w
),
subs AS (SELECT DISTINCT w.node AS employee, e.user_id AS "user" FROM walk w JOIN employee e ON e.name = w.start WHERE e.user_id IS NOT NULL),
mgrs AS (SELECT DISTINCT start AS employee, node_user AS "user" FROM walk WHERE node_user IS NOT NULL),
own AS (SELECT user_id AS u, min(name) AS emp FROM employee WHERE user_id IS NOT NULL GROUP BY 1),
ownerusers AS (SELECT DISTINCT owner AS u FROM quotation WHERE owner IS NOT NULL),
team AS (
    SELECT u AS "user", u AS member FROM ownerusers
    UNION SELECT x.u, s."user" FROM ownerusers x JOIN own o ON o.u = x.u JOIN subs s ON s.employee = o.emp
    UNION SELECT x.u, m."user" FROM ownerusers x JOIN own o ON o.u = x.u JOIN mgrs m ON m.employee = o.emp
)
, req AS (
    SELECT v.*, o.emp, q.name, q.owner, q.account_manager, a.ptype,
           EXISTS (SELECT 1 FROM team t WHERE t."user" = q.owner AND t.member = v.viewer) AS in_team
    FROM vroles v LEFT JOIN own o ON o.u = v.viewer, quotation q, (SELECT unnest(['read', 'write', 'delete']) AS ptype) a
)
SELECT viewer, name, ptype,
       CASE WHEN viewer = 'Administrator' OR ceo THEN true
            WHEN owner = viewer THEN true
            WHEN (net_manager OR net_product OR net_coordinator) AND ptype IN ('read', 'write', 'create', 'submit', 'cancel') AND in_team THEN true
            WHEN owner IS NULL THEN viewer = 'Administrator'
            WHEN net_field AND emp = account_manager THEN true
            ELSE false END AS allowed,
       CASE WHEN viewer = 'Administrator' OR ceo THEN 'admin'
            WHEN owner = viewer THEN 'owner'
            WHEN (net_manager OR net_product OR net_coordinator) AND ptype IN ('read', 'write', 'create', 'submit', 'cancel') AND in_team THEN 'team'
            WHEN owner IS NULL THEN 'no_owner'
            WHEN net_field AND emp = account_manager THEN 'account_manager'
            ELSE 'denied' END AS reason
FROM req
