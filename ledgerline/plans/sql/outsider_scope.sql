-- Quotations not owned by network users, for panel viewers without a network role.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
netusers AS (SELECT DISTINCT u FROM grants WHERE role IN ('Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')),
vroles AS (
    SELECT p.viewer,
           coalesce(bool_or(g.role IN ('Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')), false) AS network,
           coalesce(bool_or(g.role = 'CEO'), false) AS ceo,
           coalesce(bool_or(g.role = 'Administrator'), false) AS admin_role,
           coalesce(bool_or(g.role IN ('Sales Master Manager - Network', 'Sales Manager - Network')), false) AS net_manager,
           coalesce(bool_or(g.role = 'Product MGR - Network'), false) AS net_product,
           coalesce(bool_or(g.role = 'Sales Coordinator - Network DEPT'), false) AS net_coordinator,
           coalesce(bool_or(g.role IN ('Senior Sales - Network DEPT', 'Junior Sales - Network DEPT')), false) AS net_field
    FROM panel p LEFT JOIN grants g ON g.u = p.viewer GROUP BY p.viewer
)
SELECT v.viewer, q.name FROM vroles v, quotation q
WHERE NOT v.network AND q.owner NOT IN (SELECT u FROM netusers)
