WITH s AS (
  SELECT DISTINCT ON (event_id) docname, event_id, saved_at, workflow_state FROM doc_save WHERE doctype = 'Quotation'
), m AS (
  SELECT *, row_number() OVER w = 1 OR workflow_state IS DISTINCT FROM lag(workflow_state) OVER w AS moved
  FROM s WINDOW w AS (PARTITION BY docname ORDER BY saved_at, event_id)
), n AS (SELECT *, sum(moved::INT) OVER (PARTITION BY docname ORDER BY saved_at, event_id) AS step_no FROM m),
g AS (
  SELECT docname, CAST(step_no AS INT) AS step_no, any_value(workflow_state) AS workflow_state, min(saved_at) AS entered_at, count(*) AS n_saves
  FROM n GROUP BY docname, n.step_no
), t AS (SELECT *, lead(entered_at) OVER (PARTITION BY docname ORDER BY step_no) AS left_at FROM g)
SELECT docname, step_no, workflow_state, entered_at, left_at, (epoch_us(left_at) - epoch_us(entered_at)) // 1000000, n_saves FROM t
