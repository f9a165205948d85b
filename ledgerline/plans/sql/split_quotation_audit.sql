WITH lim AS (
  SELECT parent AS owner,
    CASE WHEN bool_or(role IN ('Sales Master Manager', 'Sales Manager', 'Product Manager', 'CEO')) THEN NULL
         WHEN bool_or(role = 'Junior Sales') THEN 75000.00 WHEN bool_or(role = 'Senior Sales') THEN 150000.00 END AS approval_limit
  FROM has_role WHERE parenttype = 'User' GROUP BY parent
), q AS (
  SELECT name, q.owner, party_name, transaction_date AS day, base_grand_total AS value, approval_limit
  FROM quotation q JOIN lim ON q.owner = lim.owner WHERE docstatus IN (0, 1) AND base_grand_total <= approval_limit
), days AS (SELECT DISTINCT owner, party_name, day FROM q)
SELECT d.owner, d.party_name, d.day, any_value(approval_limit), count(*), sum(value), list_sort(list(name))
FROM days d JOIN q ON q.owner = d.owner AND q.party_name = d.party_name AND q.day BETWEEN d.day - 6 AND d.day
GROUP BY d.owner, d.party_name, d.day HAVING sum(value) > any_value(approval_limit)
