-- For every panel viewer and quotation: Administrator or a member of the owner's team.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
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
SELECT p.viewer, q.name,
       p.viewer = 'Administrator' OR EXISTS (SELECT 1 FROM team t WHERE t."user" = q.owner AND t.member = p.viewer) AS allowed
FROM panel p, quotation q
