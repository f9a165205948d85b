-- Grants whose role matches a known role only after trimming spaces and ignoring case.
WITH known AS (SELECT unnest(['Junior Sales - DMS', 'Junior Sales - ALVOIP', 'Junior Sales - AVTECH', 'Senior Sales - DMS', 'Senior Sales - ALVOIP', 'Senior Sales - AVTECH', 'Junior Sales', 'Senior Sales', 'Sales Master Manager', 'Sales Manager', 'Product Manager', 'CEO', 'Sales Master Manager - Network', 'Sales Manager - Network', 'Product MGR - Network', 'Sales Coordinator - Network DEPT', 'Senior Sales - Network DEPT', 'Junior Sales - Network DEPT', 'Sales Master Manager - DMS', 'Sales Master Manager - ALVOIP', 'Sales Master Manager - AVTECH', 'Sales Manager - DMS', 'Sales Manager - ALVOIP', 'Sales Manager - AVTECH', 'Product Manager - DMS', 'Product Manager - ALVOIP', 'Product Manager - AVTECH', 'System Manager', 'Sales Coordinator - DMS', 'Sales Coordinator - ALVOIP', 'Sales Coordinator - AVTECH', 'Administrator']) AS canonical)
SELECT DISTINCT h.parent, h.role, k.canonical FROM has_role h JOIN known k ON lower(trim(h.role)) = lower(k.canonical)
WHERE h.role NOT IN (SELECT canonical FROM known)
