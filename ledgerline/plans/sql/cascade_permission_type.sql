-- Grants remaining after removing permission type 'can_view_if_account_manager' where declared.
SELECT parent, g.name AS grant_name, g.role, g.permlevel, g.perm_type
FROM (SELECT d.name AS parent, d.perm_types, unnest(d.custom_perms) AS g FROM doctype_registry d) x
WHERE NOT (coalesce(list_contains(perm_types, 'can_view_if_account_manager'), false)
           AND coalesce(g.perm_type = 'can_view_if_account_manager', false))
