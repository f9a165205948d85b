-- Customers each panel viewer owns or serves as sales person.
WITH panel AS (SELECT unnest(['Administrator', 'exec00@corp.example', 'exec01@corp.example', 'exec02@corp.example', 'exec03@corp.example', 'exec04@corp.example', 'exec05@corp.example', 'exec06@corp.example', 'exec07@corp.example', 'exec08@corp.example', 'exec09@corp.example', 'exec10@corp.example', 'exec11@corp.example']) AS viewer),
own AS (SELECT user_id AS u, min(name) AS emp FROM employee WHERE user_id IS NOT NULL GROUP BY 1),
ownsp AS (SELECT o.u, o.emp, e.sales_person FROM own o JOIN employee e ON e.name = o.emp),
ste AS (SELECT c.name AS customer, unnest(c.sales_team).sales_person AS sales_person FROM customer_master c)
SELECT p.viewer, c.name AS customer FROM panel p JOIN customer_master c ON c.owner = p.viewer
UNION
SELECT p.viewer, ste.customer FROM panel p JOIN ownsp o ON o.u = p.viewer JOIN ste ON ste.sales_person = o.sales_person
WHERE o.sales_person IS NOT NULL
