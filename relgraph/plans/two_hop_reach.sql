WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
s AS (SELECT src, dst FROM e WHERE src <> dst),
r AS (SELECT src AS v, dst AS w FROM s UNION SELECT a.src, b.dst FROM s a JOIN s b ON a.dst = b.src WHERE a.src <> b.dst),
c2 AS (SELECT v, count(*) AS n FROM r GROUP BY v),
c1 AS (SELECT src AS v, count(*) AS n FROM s GROUP BY src)
SELECT v.video_id, coalesce(c1.n, 0)::BIGINT AS reach_1, coalesce(c2.n, 0)::BIGINT AS reach_2
FROM v LEFT JOIN c1 ON c1.v = v.video_id LEFT JOIN c2 ON c2.v = v.video_id
