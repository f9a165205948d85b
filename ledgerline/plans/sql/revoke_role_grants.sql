-- Grants remaining after deleting every grant of 'Junior Sales - DMS'.
SELECT parent, g.name AS grant_name, g.role, g.permlevel
FROM (SELECT d.name AS parent, unnest(d.custom_perms) AS g FROM doctype_registry d) x
WHERE g.role IS DISTINCT FROM 'Junior Sales - DMS'
