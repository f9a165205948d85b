-- Quotations each panel viewer owns or account-manages through their employee record.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
own AS (SELECT user_id AS u, min(name) AS emp FROM employee WHERE user_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT p.viewer, q.name FROM panel p LEFT JOIN own o ON o.u = p.viewer
JOIN quotation q ON q.owner = p.viewer OR (o.emp IS NOT NULL AND q.account_manager = o.emp)
