WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
o AS (SELECT src AS video_id, count(*) AS n FROM e GROUP BY src),
i AS (SELECT dst AS video_id, count(*) AS n FROM e GROUP BY dst),
d AS (SELECT v.video_id, coalesce(o.n, 0)::BIGINT AS outgoing_degree, coalesce(i.n, 0)::BIGINT AS incoming_degree,
             (coalesce(o.n, 0) + coalesce(i.n, 0))::BIGINT AS total_degree
      FROM v LEFT JOIN o USING (video_id) LEFT JOIN i USING (video_id))
SELECT avg(outgoing_degree)::DOUBLE AS avg_outgoing_degree, max(outgoing_degree) AS max_outgoing_degree, min(outgoing_degree) AS min_outgoing_degree,
       avg(incoming_degree)::DOUBLE AS avg_incoming_degree, max(incoming_degree) AS max_incoming_degree, min(incoming_degree) AS min_incoming_degree,
       avg(total_degree)::DOUBLE AS avg_total_degree, max(total_degree) AS max_total_degree, min(total_degree) AS min_total_degree
FROM d
