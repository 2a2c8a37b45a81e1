WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
od AS (SELECT src, count(*)::DOUBLE AS outdeg FROM e GROUP BY src),
sd AS (SELECT DISTINCT video_id FROM (SELECT video_id FROM v WHERE uploader = 'tallowfinch_tv') WHERE video_id IN (SELECT video_id FROM v)),
b AS (SELECT x.video_id, CASE WHEN x.video_id IN (SELECT video_id FROM sd) THEN 0.15000000000000002::DOUBLE / (SELECT count(*) FROM sd) ELSE 0.0 END AS base FROM v x),
pr0 AS MATERIALIZED (SELECT video_id, base AS score FROM b),
pr1 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr0 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr0 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr2 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr1 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr1 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr3 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr2 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr2 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr4 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr3 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr3 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr5 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr4 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr4 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr6 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr5 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr5 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr7 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr6 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr6 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr8 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr7 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr7 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr9 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr8 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr8 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr10 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr9 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr9 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr11 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr10 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr10 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr12 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr11 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr11 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr13 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr12 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr12 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr14 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr13 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr13 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr15 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr14 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr14 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr16 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr15 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr15 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr17 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr16 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr16 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr18 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr17 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr17 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr19 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr18 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr18 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr20 AS MATERIALIZED (SELECT x.video_id, b.base + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr19 x JOIN b USING (video_id) LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM e e
     JOIN pr19 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
deltas AS (SELECT 1 AS k, max(abs(a.score - b.score)) AS ch FROM pr1 a JOIN pr0 b USING (video_id) UNION ALL SELECT 2 AS k, max(abs(a.score - b.score)) AS ch FROM pr2 a JOIN pr1 b USING (video_id) UNION ALL SELECT 3 AS k, max(abs(a.score - b.score)) AS ch FROM pr3 a JOIN pr2 b USING (video_id) UNION ALL SELECT 4 AS k, max(abs(a.score - b.score)) AS ch FROM pr4 a JOIN pr3 b USING (video_id) UNION ALL SELECT 5 AS k, max(abs(a.score - b.score)) AS ch FROM pr5 a JOIN pr4 b USING (video_id) UNION ALL SELECT 6 AS k, max(abs(a.score - b.score)) AS ch FROM pr6 a JOIN pr5 b USING (video_id) UNION ALL SELECT 7 AS k, max(abs(a.score - b.score)) AS ch FROM pr7 a JOIN pr6 b USING (video_id) UNION ALL SELECT 8 AS k, max(abs(a.score - b.score)) AS ch FROM pr8 a JOIN pr7 b USING (video_id) UNION ALL SELECT 9 AS k, max(abs(a.score - b.score)) AS ch FROM pr9 a JOIN pr8 b USING (video_id) UNION ALL SELECT 10 AS k, max(abs(a.score - b.score)) AS ch FROM pr10 a JOIN pr9 b USING (video_id) UNION ALL SELECT 11 AS k, max(abs(a.score - b.score)) AS ch FROM pr11 a JOIN pr10 b USING (video_id) UNION ALL SELECT 12 AS k, max(abs(a.score - b.score)) AS ch FROM pr12 a JOIN pr11 b USING (video_id) UNION ALL SELECT 13 AS k, max(abs(a.score - b.score)) AS ch FROM pr13 a JOIN pr12 b USING (video_id) UNION ALL SELECT 14 AS k, max(abs(a.score - b.score)) AS ch FROM pr14 a JOIN pr13 b USING (video_id) UNION ALL SELECT 15 AS k, max(abs(a.score - b.score)) AS ch FROM pr15 a JOIN pr14 b USING (video_id) UNION ALL SELECT 16 AS k, max(abs(a.score - b.score)) AS ch FROM pr16 a JOIN pr15 b USING (video_id) UNION ALL SELECT 17 AS k, max(abs(a.score - b.score)) AS ch FROM pr17 a JOIN pr16 b USING (video_id) UNION ALL SELECT 18 AS k, max(abs(a.score - b.score)) AS ch FROM pr18 a JOIN pr17 b USING (video_id) UNION ALL SELECT 19 AS k, max(abs(a.score - b.score)) AS ch FROM pr19 a JOIN pr18 b USING (video_id) UNION ALL SELECT 20 AS k, max(abs(a.score - b.score)) AS ch FROM pr20 a JOIN pr19 b USING (video_id)),
stop AS (SELECT coalesce(min(k), 20) AS k FROM deltas WHERE ch < 1e-07),
scores AS (SELECT video_id, score FROM (SELECT 1 AS k, video_id, score FROM pr1 UNION ALL SELECT 2 AS k, video_id, score FROM pr2 UNION ALL SELECT 3 AS k, video_id, score FROM pr3 UNION ALL SELECT 4 AS k, video_id, score FROM pr4 UNION ALL SELECT 5 AS k, video_id, score FROM pr5 UNION ALL SELECT 6 AS k, video_id, score FROM pr6 UNION ALL SELECT 7 AS k, video_id, score FROM pr7 UNION ALL SELECT 8 AS k, video_id, score FROM pr8 UNION ALL SELECT 9 AS k, video_id, score FROM pr9 UNION ALL SELECT 10 AS k, video_id, score FROM pr10 UNION ALL SELECT 11 AS k, video_id, score FROM pr11 UNION ALL SELECT 12 AS k, video_id, score FROM pr12 UNION ALL SELECT 13 AS k, video_id, score FROM pr13 UNION ALL SELECT 14 AS k, video_id, score FROM pr14 UNION ALL SELECT 15 AS k, video_id, score FROM pr15 UNION ALL SELECT 16 AS k, video_id, score FROM pr16 UNION ALL SELECT 17 AS k, video_id, score FROM pr17 UNION ALL SELECT 18 AS k, video_id, score FROM pr18 UNION ALL SELECT 19 AS k, video_id, score FROM pr19 UNION ALL SELECT 20 AS k, video_id, score FROM pr20) WHERE k = (SELECT k FROM stop))
SELECT video_id, score FROM scores
