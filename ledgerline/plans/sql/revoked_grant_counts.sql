-- Grants of 'Junior Sales - DMS' per permlevel, as a revocation deletes them.
SELECT 'Junior Sales - DMS' AS role, g.permlevel, count(*)::BIGINT AS n_deleted
FROM (SELECT unnest(custom_perms) AS g FROM doctype_registry) x
WHERE g.role = 'Junior Sales - DMS'
GROUP BY g.permlevel
