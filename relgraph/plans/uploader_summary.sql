WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
il AS (SELECT dst AS video_id, count(*) AS n FROM e GROUP BY dst)
SELECT uploader, count(*) AS videos, sum(views)::BIGINT AS total_views, avg(rate) AS avg_rate,
       coalesce(sum(il.n), 0)::BIGINT AS in_links
FROM v LEFT JOIN il USING (video_id) WHERE uploader IS NOT NULL GROUP BY uploader
