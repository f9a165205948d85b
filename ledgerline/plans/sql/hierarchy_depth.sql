-- Root, depth, dangling link and cycle flag of every employee's chain.
WITH full_walk AS (
    WITH RECURSIVE w(start, cur, parent, dist, path, state) AS (
        SELECT name, name, reports_to, 0, [name], CASE WHEN reports_to IS NULL THEN 'top' END FROM employee
        UNION ALL
        SELECT w.start,
               coalesce(p.name, w.cur),
               p.reports_to,
               CASE WHEN p.name IS NULL THEN w.dist ELSE w.dist + 1 END,
               list_append(w.path, p.name),
               CASE WHEN p.name IS NULL THEN 'dangling'
                    WHEN list_contains(w.path, p.name) THEN 'cycle'
                    WHEN p.reports_to IS NULL THEN 'top' END
        FROM w LEFT JOIN employee p ON p.name = w.parent
        WHERE w.state IS NULL
    ) SELECT * FROM w WHERE state IS NOT NULL
)
SELECT start AS employee,
       CASE WHEN state <> 'cycle' THEN cur END AS root,
       CASE WHEN state <> 'cycle' THEN dist END::INT AS depth,
       state = 'dangling' AS dangling,
       state = 'cycle' AS in_cycle
FROM full_walk
