WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
p AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e) WHERE a <> b),
l0 AS MATERIALIZED (SELECT video_id, video_id AS label FROM v),
c1 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l0 l ON l.video_id = p.a GROUP BY 1, 2),
w1 AS (SELECT video_id, label FROM c1 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l1 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l0 x LEFT JOIN w1 w USING (video_id)),
c2 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l1 l ON l.video_id = p.a GROUP BY 1, 2),
w2 AS (SELECT video_id, label FROM c2 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l2 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l1 x LEFT JOIN w2 w USING (video_id)),
c3 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l2 l ON l.video_id = p.a GROUP BY 1, 2),
w3 AS (SELECT video_id, label FROM c3 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l3 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l2 x LEFT JOIN w3 w USING (video_id)),
c4 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l3 l ON l.video_id = p.a GROUP BY 1, 2),
w4 AS (SELECT video_id, label FROM c4 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l4 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l3 x LEFT JOIN w4 w USING (video_id)),
c5 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l4 l ON l.video_id = p.a GROUP BY 1, 2),
w5 AS (SELECT video_id, label FROM c5 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l5 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l4 x LEFT JOIN w5 w USING (video_id)),
c6 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l5 l ON l.video_id = p.a GROUP BY 1, 2),
w6 AS (SELECT video_id, label FROM c6 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l6 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l5 x LEFT JOIN w6 w USING (video_id)),
c7 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l6 l ON l.video_id = p.a GROUP BY 1, 2),
w7 AS (SELECT video_id, label FROM c7 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l7 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l6 x LEFT JOIN w7 w USING (video_id)),
c8 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l7 l ON l.video_id = p.a GROUP BY 1, 2),
w8 AS (SELECT video_id, label FROM c8 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l8 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l7 x LEFT JOIN w8 w USING (video_id)),
c9 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l8 l ON l.video_id = p.a GROUP BY 1, 2),
w9 AS (SELECT video_id, label FROM c9 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l9 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l8 x LEFT JOIN w9 w USING (video_id)),
c10 AS (SELECT p.b AS video_id, l.label, count(*) AS n FROM p JOIN l9 l ON l.video_id = p.a GROUP BY 1, 2),
w10 AS (SELECT video_id, label FROM c10 QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY n DESC, label) = 1),
l10 AS MATERIALIZED (SELECT x.video_id, coalesce(w.label, x.label) AS label FROM l9 x LEFT JOIN w10 w USING (video_id))
SELECT video_id, label AS community FROM l10
