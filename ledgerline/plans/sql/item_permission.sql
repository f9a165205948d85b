-- Item permission for every (owner, item) quoted: company juniors may not pick Professional Service items.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
jr AS (SELECT u, string_agg(role, ', ' ORDER BY role) AS roles FROM grants WHERE role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH') GROUP BY u),
req AS (SELECT DISTINCT q.owner, qi.item_code FROM quotation_item qi JOIN quotation q ON q.name = qi.parent)
SELECT r.owner, r.item_code,
       NOT coalesce(im.item_group = 'Professional Service' AND jr.roles IS NOT NULL, false) AS allowed,
       CASE WHEN coalesce(im.item_group = 'Professional Service' AND jr.roles IS NOT NULL, false) THEN jr.roles END AS matched_roles
FROM req r LEFT JOIN item_master im ON im.name = r.item_code LEFT JOIN jr ON jr.u = r.owner
