-- Grant table (without grant names, which are left open) after replacing the level-0 grants of the full-access roles on ordinary types.
WITH g AS (SELECT d.name AS parent, d.istable, d.issingle, unnest(d.custom_perms) AS g FROM doctype_registry d)
SELECT parent, g.role, g.permlevel, g.perm_type, (coalesce(g.g."select", false)::INT + coalesce(g.g."read", false)::INT + coalesce(g.g."write", false)::INT + coalesce(g.g."create", false)::INT + coalesce(g.g."delete", false)::INT + coalesce(g.g."print", false)::INT + coalesce(g.g."email", false)::INT + coalesce(g.g."report", false)::INT + coalesce(g.g."import", false)::INT + coalesce(g.g."export", false)::INT + coalesce(g.g."share", false)::INT + coalesce(g.g."amend", false)::INT + coalesce(g.g."submit", false)::INT + coalesce(g.g."cancel", false)::INT) AS n_true_flags
FROM g
WHERE NOT (NOT coalesce(istable, false) AND NOT coalesce(issingle, false) AND coalesce(g.permlevel = 0, false)
           AND coalesce(g.role IN ('System Manager', 'Sales Master Manager - DMS', 'Sales Master Manager - ALVOIP', 'Sales Master Manager - AVTECH', 'Sales Manager - DMS', 'Sales Manager - ALVOIP', 'Sales Manager - AVTECH'), false))
UNION ALL
SELECT d.name, r.role, 0, NULL, 14
FROM doctype_registry d, (SELECT unnest(['System Manager', 'Sales Master Manager - DMS', 'Sales Master Manager - ALVOIP', 'Sales Master Manager - AVTECH', 'Sales Manager - DMS', 'Sales Manager - ALVOIP', 'Sales Manager - AVTECH']) AS role) r
WHERE NOT coalesce(d.istable, false) AND NOT coalesce(d.issingle, false)
