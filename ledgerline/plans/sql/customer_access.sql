-- Customer access verdicts for every panel viewer, customer and action.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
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
),
own AS (SELECT user_id AS u, min(name) AS emp FROM employee WHERE user_id IS NOT NULL GROUP BY 1),
ownsp AS (SELECT o.u, o.emp, e.sales_person FROM own o JOIN employee e ON e.name = o.emp),
ste AS (SELECT c.name AS customer, unnest(c.sales_team).sales_person AS sales_person FROM customer_master c)
, req AS (
    SELECT v.*, o.sales_person AS sp, c.name, c.owner, a.ptype, false AS is_new,
           EXISTS (SELECT 1 FROM ste WHERE ste.customer = c.name AND ste.sales_person = o.sales_person) AS on_team
    FROM vroles v LEFT JOIN ownsp o ON o.u = v.viewer, customer_master c, (SELECT unnest(['read', 'write', 'delete']) AS ptype) a
)
SELECT viewer, name, ptype,
       CASE WHEN viewer = 'Administrator' OR ceo OR net_manager THEN true
            WHEN net_field AND is_new THEN true
            WHEN net_field AND owner = viewer THEN ptype = 'read'
            WHEN net_field AND sp IS NULL THEN false
            WHEN net_field AND on_team THEN true
            ELSE false END AS allowed,
       CASE WHEN viewer = 'Administrator' OR ceo OR net_manager THEN 'admin'
            WHEN net_field AND is_new THEN 'new'
            WHEN net_field AND owner = viewer THEN 'owner'
            WHEN net_field AND sp IS NULL THEN 'missing_sales_person'
            WHEN net_field AND on_team THEN 'sales_team'
            ELSE 'no_rule' END AS reason
FROM req
