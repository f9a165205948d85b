-- Role-set flags of every user granted roles with parenttype User.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User')
SELECT u AS "user",
       bool_or(role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH', 'Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH')) AS restricted,
       bool_or(role = 'Junior Sales') AS plain_junior,
       bool_or(role = 'Senior Sales') AS plain_senior,
       bool_or(role IN ('Sales Master Manager', 'Sales Manager', 'Product Manager', 'CEO')) AS plain_top,
       bool_or(role IN ('Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')) AS network,
       bool_or(role IN ('Sales Master Manager - DMS', 'Sales Master Manager - ALVOIP', 'Sales Master Manager - AVTECH', 'Sales Manager - DMS', 'Sales Manager - ALVOIP', 'Sales Manager - AVTECH', 'Product Manager - DMS', 'Product Manager - ALVOIP', 'Product Manager - AVTECH', 'System Manager')) AS discount_top,
       list_sort(list(DISTINCT role)) AS roles
FROM grants GROUP BY u
