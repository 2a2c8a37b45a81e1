WITH e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM video_nodes) AND l.dst IN (SELECT video_id FROM video_nodes)),
n AS (SELECT dst, count(*) AS listers FROM e GROUP BY dst),
p AS (SELECT a.dst AS video_id, b.dst AS companion, count(*) AS together FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
s AS (SELECT p.*, together / (x.listers + y.listers - together)::DOUBLE AS similarity
      FROM p JOIN n x ON x.dst = p.video_id JOIN n y ON y.dst = p.companion)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, together DESC, companion)::INT AS position,
       companion, together, similarity
FROM s QUALIFY position <= 10
