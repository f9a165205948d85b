-- Customers each panel viewer may list under their role's rule.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
netusers AS (SELECT DISTINCT u FROM grants WHERE role IN ('Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')),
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
crule AS (
    SELECT viewer, CASE WHEN viewer = 'Administrator' OR ceo THEN 'all'
                        WHEN NOT network THEN 'outsider'
                        WHEN net_manager THEN 'team'
                        WHEN net_coordinator THEN 'team'
                        WHEN net_field THEN 'assigned'
                        ELSE 'no_rule' END AS rule
    FROM vroles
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
ownsp AS (SELECT o.u, o.emp, e.sales_person FROM own o JOIN employee e ON e.name = o.emp),
panelusers AS (SELECT viewer AS u FROM panel),
team AS (
    SELECT u AS "user", u AS member FROM panelusers
    UNION SELECT x.u, s."user" FROM panelusers x JOIN own o ON o.u = x.u JOIN subs s ON s.employee = o.emp
    UNION SELECT x.u, m."user" FROM panelusers x JOIN own o ON o.u = x.u JOIN mgrs m ON m.employee = o.emp
),
ste AS (SELECT c.name AS customer, unnest(c.sales_team).sales_person AS sales_person FROM customer_master c),
tsp AS (SELECT DISTINCT t."user", e.sales_person FROM team t JOIN employee e ON e.user_id = t.member WHERE e.sales_person IS NOT NULL)
, teamc AS (
    SELECT t."user" AS viewer, c.name AS customer FROM team t JOIN customer_master c ON c.owner = t.member
    UNION
    SELECT s."user", ste.customer FROM tsp s JOIN ste ON ste.sales_person = s.sales_person
), assignedc AS (
    SELECT p.viewer, c.name AS customer FROM panel p JOIN customer_master c ON c.owner = p.viewer
    UNION
    SELECT p.viewer, ste.customer FROM panel p JOIN ownsp o ON o.u = p.viewer JOIN ste ON ste.sales_person = o.sales_person
    WHERE o.sales_person IS NOT NULL
)
SELECT r.viewer, r.rule, c.name AS customer FROM crule r, customer_master c WHERE r.rule = 'all'
UNION ALL
SELECT r.viewer, r.rule, c.name FROM crule r, customer_master c
WHERE r.rule = 'outsider' AND c.owner NOT IN (SELECT u FROM netusers)
UNION ALL
SELECT r.viewer, r.rule, t.customer FROM crule r JOIN teamc t ON t.viewer = r.viewer WHERE r.rule = 'team'
UNION ALL
SELECT r.viewer, r.rule, a.customer FROM crule r JOIN assignedc a ON a.viewer = r.viewer WHERE r.rule = 'assigned'
UNION ALL
SELECT viewer, rule, NULL FROM crule WHERE rule = 'no_rule'
