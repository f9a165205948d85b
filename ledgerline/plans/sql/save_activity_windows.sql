-- Hourly counts of distinct saves per doctype and docstatus, late saves dropped.
WITH ev AS (SELECT DISTINCT * FROM doc_save), marked AS (
    SELECT *, max(saved_at) OVER (ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 2 HOUR AS watermark
    FROM ev
)
SELECT date_trunc('hour', saved_at) AS window_start, doctype, docstatus, count(*)::BIGINT AS n_saves
FROM marked WHERE watermark IS NULL OR saved_at >= watermark
GROUP BY 1, 2, 3
