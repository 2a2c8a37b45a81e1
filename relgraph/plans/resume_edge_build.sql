WITH im AS (SELECT DISTINCT src, dst FROM (SELECT video_id AS src, unnest(string_split(related_ids, ',')) AS dst FROM video_nodes WHERE related_ids IS NOT NULL)
       WHERE dst <> '' AND dst IN (SELECT video_id FROM video_nodes))
SELECT src, dst FROM related_links UNION SELECT src, dst FROM im
