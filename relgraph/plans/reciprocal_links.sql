WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v))
SELECT a.src AS video_a, a.dst AS video_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
