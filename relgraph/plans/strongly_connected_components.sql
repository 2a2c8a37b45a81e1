WITH RECURSIVE v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
r(x, y) AS (SELECT video_id, video_id FROM v UNION SELECT r.x, e.dst FROM r JOIN e ON e.src = r.y),
m AS (SELECT a.x, a.y FROM r a JOIN r b ON a.x = b.y AND a.y = b.x),
c AS (SELECT x AS video_id, min(y) AS component, count(*) AS component_size FROM m GROUP BY x)
SELECT video_id, component, component_size::BIGINT AS component_size FROM c
