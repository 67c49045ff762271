SELECT *,
       CASE WHEN max(received_at) OVER file < TIMESTAMPTZ '2025-01-15 00:00:00Z' THEN 1
            WHEN max(received_at) OVER file < TIMESTAMPTZ '2025-02-01 00:00:00Z' THEN 2
            ELSE 3 END AS load_run
FROM ${feed_as_silver}
WINDOW file AS (PARTITION BY file_id)
