WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v))
SELECT dst AS video_id, src AS neighbor FROM e
UNION ALL SELECT video_id, NULL FROM v WHERE video_id NOT IN (SELECT dst FROM e)
