WITH latest AS (SELECT max(business_date) FROM feed_files),
owed AS (
    SELECT acquirer,
           unnest(generate_series(min(business_date), (FROM latest), INTERVAL 1 DAY))::DATE
               AS business_date
    FROM feed_files
    GROUP BY acquirer
), uncovered AS (
    SELECT *,
           business_date - row_number() OVER (PARTITION BY acquirer ORDER BY business_date)::INT
               AS run
    FROM owed
    ANTI JOIN feed_files USING (acquirer, business_date)
)
SELECT acquirer, min(business_date) AS gap_start, max(business_date) AS gap_end,
       count(*)::INT AS missing_days, gap_end = (FROM latest) AS still_open
FROM uncovered
GROUP BY acquirer, run
