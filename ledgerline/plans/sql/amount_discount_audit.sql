-- Fixed-discount verdict per quotation by its owner's tier.
WITH grants AS (SELECT DISTINCT parent AS u, role FROM has_role WHERE parenttype = 'User'),
tiers AS (
    SELECT u,
           CASE WHEN bool_or(role IN ('Sales Master Manager - DMS', 'Sales Master Manager - ALVOIP', 'Sales Master Manager - AVTECH', 'Sales Manager - DMS', 'Sales Manager - ALVOIP', 'Sales Manager - AVTECH', 'Product Manager - DMS', 'Product Manager - ALVOIP', 'Product Manager - AVTECH', 'System Manager')) THEN 'top'
                WHEN bool_or(role IN ('Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH')) THEN 'senior'
                WHEN bool_or(role IN ('Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH')) THEN 'junior'
                WHEN bool_or(role IN ('Sales Coordinator - DMS', 'Sales Coordinator - ALVOIP', 'Sales Coordinator - AVTECH')) THEN 'coordinator'
                ELSE 'default' END AS tier
    FROM grants GROUP BY u
), tier_rights(tier, max_pct, can_percent, can_fixed, can_change_price_list) AS (
    VALUES ('top', 100, true, true, true), ('senior', 10, true, false, true), ('junior', 5, true, false, false),
           ('coordinator', 0, false, false, false), ('default', 0, true, true, false)
), qt AS (
    SELECT q.*, r.tier, r.max_pct, r.can_percent, r.can_fixed, r.can_change_price_list
    FROM quotation q LEFT JOIN tiers t ON t.u = q.owner
    JOIN tier_rights r ON r.tier = coalesce(t.tier, 'default')
)
SELECT name, CASE WHEN discount_amount > 0 AND NOT can_fixed THEN 'reset'
            WHEN discount_amount > 0 AND net_total IS NOT NULL AND net_total <> 0
                 AND ((net_total > 0 AND discount_amount * 5 > net_total) OR (net_total < 0 AND discount_amount * 5 < net_total)) THEN 'warn'
            ELSE 'ok' END AS verdict,
       CASE WHEN discount_amount > 0 AND NOT can_fixed THEN 0 ELSE discount_amount END::DECIMAL(18,2) AS effective_amount,
       CASE WHEN net_total IS NOT NULL AND net_total <> 0 THEN
            (round(discount_amount::DECIMAL(38,10) * 100 / net_total, 2))::DECIMAL(9,2) END AS discount_ratio_pct
FROM qt
