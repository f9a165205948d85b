-- Current state of every saved document: its latest save, and the number of saves.
WITH ev AS (SELECT DISTINCT * FROM doc_save),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doctype, docname ORDER BY saved_at DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY doctype, docname) AS n_saves
    FROM ev
)
SELECT doctype, docname, event_id, saved_at, "user", docstatus, workflow_state, additional_discount_percentage,
       base_grand_total, n_saves::BIGINT AS n_saves
FROM ranked WHERE rn = 1
