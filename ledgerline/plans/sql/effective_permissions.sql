WITH g AS (SELECT name AS doctype, unnest(custom_perms) AS p FROM doctype_registry),
held AS (SELECT DISTINCT parent AS "user", role FROM has_role WHERE parenttype = 'User'),
matched AS (SELECT h."user", g.doctype, coalesce(g.p.permlevel, 0) AS permlevel, g.p AS p FROM held h JOIN g ON g.p.role = h.role)
SELECT "user", doctype, permlevel,
  list_sort(list_filter([CASE WHEN bool_or(p."select") THEN 'select' END,
    CASE WHEN bool_or(p."read") THEN 'read' END,
    CASE WHEN bool_or(p."write") THEN 'write' END,
    CASE WHEN bool_or(p."create") THEN 'create' END,
    CASE WHEN bool_or(p."delete") THEN 'delete' END,
    CASE WHEN bool_or(p."print") THEN 'print' END,
    CASE WHEN bool_or(p."email") THEN 'email' END,
    CASE WHEN bool_or(p."report") THEN 'report' END,
    CASE WHEN bool_or(p."import") THEN 'import' END,
    CASE WHEN bool_or(p."export") THEN 'export' END,
    CASE WHEN bool_or(p."share") THEN 'share' END,
    CASE WHEN bool_or(p."amend") THEN 'amend' END,
    CASE WHEN bool_or(p."submit") THEN 'submit' END,
    CASE WHEN bool_or(p."cancel") THEN 'cancel' END], lambda x: x IS NOT NULL)),
  coalesce(list_sort(list(DISTINCT p.perm_type) FILTER (p.perm_type IS NOT NULL)), []),
  list_sort(list(DISTINCT p.role))
FROM matched GROUP BY "user", doctype, permlevel
