WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
o AS (SELECT src AS video_id, count(*) AS n FROM e GROUP BY src),
i AS (SELECT dst AS video_id, count(*) AS n FROM e GROUP BY dst),
d AS (SELECT v.video_id, coalesce(o.n, 0)::BIGINT AS outgoing_degree, coalesce(i.n, 0)::BIGINT AS incoming_degree,
             (coalesce(o.n, 0) + coalesce(i.n, 0))::BIGINT AS total_degree
      FROM v LEFT JOIN o USING (video_id) LEFT JOIN i USING (video_id))
SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst) AS mutual_pairs,
       (SELECT count(*) FROM d WHERE total_degree = 0) AS isolated,
       (SELECT count(*) FROM d WHERE outgoing_degree = 0) AS sinks
