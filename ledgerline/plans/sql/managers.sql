-- Users up every employee's management chain.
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
mgrs AS (SELECT DISTINCT start AS employee, node_user AS "user" FROM walk WHERE node_user IS NOT NULL)
SELECT * FROM mgrs
