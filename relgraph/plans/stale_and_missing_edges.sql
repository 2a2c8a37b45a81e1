WITH im AS (SELECT DISTINCT src, dst FROM (SELECT video_id AS src, unnest(string_split(related_ids, ',')) AS dst FROM video_nodes WHERE related_ids IS NOT NULL)
       WHERE dst <> '' AND dst IN (SELECT video_id FROM video_nodes)),
st AS (SELECT DISTINCT src, dst FROM related_links)
SELECT src, dst, 'stale' AS status FROM (SELECT * FROM st EXCEPT SELECT * FROM im)
UNION ALL SELECT src, dst, 'missing' FROM (SELECT * FROM im EXCEPT SELECT * FROM st)
