-- Each named column that a file declares, with its position and with A to Z lower-cased.
SELECT file_id, position,
       translate(entry.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS column_name,
       translate(entry.data_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS data_type
FROM (SELECT file_id, unnest(declared_columns) AS entry,
             generate_subscripts(declared_columns, 1) AS position
      FROM feed_files)
WHERE entry.column_name IS NOT NULL
