-- Quotations each panel viewer owns, or managed by them or a direct report with a sales person.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
own AS (SELECT user_id AS u, min(name) AS emp FROM employee WHERE user_id IS NOT NULL GROUP BY 1),
ownsp AS (SELECT o.u, o.emp, e.sales_person FROM own o JOIN employee e ON e.name = o.emp)
, mgr AS (
    SELECT o.u AS viewer, o.emp AS am FROM ownsp o WHERE o.sales_person IS NOT NULL
    UNION
    SELECT o.u, e.name FROM ownsp o JOIN employee e ON e.reports_to = o.emp
    WHERE o.sales_person IS NOT NULL AND e.sales_person IS NOT NULL
)
SELECT p.viewer, q.name FROM panel p JOIN quotation q ON q.owner = p.viewer
UNION
SELECT m.viewer, q.name FROM mgr m JOIN quotation q ON q.account_manager = m.am
WHERE m.viewer IN (SELECT viewer FROM panel)
