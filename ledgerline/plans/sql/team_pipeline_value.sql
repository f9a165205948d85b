-- Open submitted quotation count and value owned by each employee user's team.
WITH walk AS (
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
empusers AS (SELECT DISTINCT user_id AS u FROM employee WHERE user_id IS NOT NULL),
team AS (
    SELECT u AS "user", u AS member FROM empusers
    UNION SELECT x.u, s."user" FROM empusers x JOIN own o ON o.u = x.u JOIN subs s ON s.employee = o.emp
    UNION SELECT x.u, m."user" FROM empusers x JOIN own o ON o.u = x.u JOIN mgrs m ON m.employee = o.emp
)
SELECT e.u AS "user", count(q.name)::BIGINT AS n_quotations, coalesce(sum(q.base_grand_total), 0)::DECIMAL(28,2) AS open_value
FROM empusers e LEFT JOIN team t ON t."user" = e.u
LEFT JOIN quotation q ON q.owner = t.member AND q.docstatus = 1 AND q.status IN ('Open', 'Partially Ordered')
GROUP BY e.u
