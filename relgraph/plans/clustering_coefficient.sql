WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
p AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e) WHERE a <> b),
dg AS (SELECT a AS video_id, count(*) AS degree FROM p GROUP BY a),
t AS (SELECT p1.a AS video_id, count(*) AS tri FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b GROUP BY p1.a),
tc AS (SELECT v.video_id, coalesce(dg.degree, 0)::BIGINT AS degree, coalesce(t.tri, 0)::BIGINT AS triangles
       FROM v LEFT JOIN dg USING (video_id) LEFT JOIN t USING (video_id)),
cc AS (SELECT video_id, CASE WHEN degree >= 2 THEN 2.0 * triangles / (degree * (degree - 1)) END AS coefficient FROM tc)
SELECT video_id, coefficient FROM cc UNION ALL SELECT NULL, avg(coefficient) FROM cc
