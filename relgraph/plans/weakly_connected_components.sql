WITH RECURSIVE v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
p AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e) WHERE a <> b),
r(x, y) AS (SELECT video_id, video_id FROM v UNION SELECT r.x, p.b FROM r JOIN p ON p.a = r.y),
c AS (SELECT x AS video_id, min(y) AS component, count(*) AS component_size FROM r GROUP BY x)
SELECT video_id, component, component_size::BIGINT AS component_size FROM c
