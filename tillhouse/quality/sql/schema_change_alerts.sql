WITH layouts AS (
    SELECT file_id, column_name, arg_min(coalesce(data_type, 'unknown'), position) AS data_type
    FROM ${declared_entries}
    GROUP BY ALL
), files AS (
    SELECT acquirer, file_id, row_number() OVER sent AS place, lag(file_id) OVER sent AS predecessor
    FROM feed_files
    WHERE file_id IN (SELECT file_id FROM layouts)
    WINDOW sent AS (PARTITION BY acquirer ORDER BY business_date, delivered_at, file_id)
), old AS (
    SELECT f.file_id, column_name, data_type AS old_type
    FROM files AS f JOIN layouts AS l ON l.file_id = f.predecessor
)
SELECT acquirer, file_id,
       (1 + dense_rank() OVER (PARTITION BY acquirer ORDER BY place))::INT AS version_no,
       column_name, old_type, data_type AS new_type,
       CASE WHEN old_type IS NULL THEN 'added'
            WHEN data_type IS NULL THEN 'removed'
            WHEN (old_type, data_type) IN (('int', 'bigint'), ('float', 'double')) THEN 'widened'
            ELSE 'retyped' END AS change_kind,
       change_kind IN ('removed', 'retyped') AS incompatible
FROM old
FULL JOIN layouts USING (file_id, column_name)
JOIN files USING (file_id)
WHERE place > 1 AND old_type IS DISTINCT FROM data_type
