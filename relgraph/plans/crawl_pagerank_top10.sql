WITH lines AS (SELECT DISTINCT file_seq, line_no, line FROM crawl_lines),
split AS (SELECT file_seq, line_no, string_split(regexp_replace(line, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS f FROM lines),
rec AS (SELECT file_seq, line_no,
       nullif(f[1], '') AS video_id,
       nullif(f[2], '') AS uploader,
       nullif(f[3], '') AS age,
       nullif(f[4], '') AS category,
       nullif(f[5], '') AS length,
       nullif(f[6], '') AS views,
       nullif(f[7], '') AS rate,
       nullif(f[8], '') AS ratings,
       nullif(f[9], '') AS comments,
       nullif(array_to_string(f[10:], ','), '') AS related_ids
FROM split),
typed AS (SELECT file_seq, line_no,
       video_id,
       uploader,
       CASE WHEN regexp_matches(age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS age,
       category,
       CASE WHEN regexp_matches(length, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS length,
       CASE WHEN regexp_matches(views, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS views,
       CASE WHEN regexp_matches(rate, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND isfinite(TRY_CAST(trim(rate) AS DOUBLE)) THEN TRY_CAST(trim(rate) AS DOUBLE) END AS rate,
       CASE WHEN regexp_matches(ratings, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS ratings,
       CASE WHEN regexp_matches(comments, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS comments,
       related_ids
FROM rec),
win AS (SELECT * FROM typed WHERE video_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_seq DESC, line_no DESC) = 1),
tok AS (SELECT video_id AS src, unnest(string_split(related_ids, ',')) AS dst FROM win WHERE related_ids IS NOT NULL),
fe AS (SELECT DISTINCT src, dst FROM tok WHERE dst <> '' AND dst IN (SELECT video_id FROM win)),
od AS (SELECT src, count(*)::DOUBLE AS outdeg FROM fe GROUP BY src),
pr0 AS MATERIALIZED (SELECT video_id, 0.15000000000000002::DOUBLE AS score FROM win),
pr1 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr0 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr0 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr2 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr1 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr1 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr3 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr2 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr2 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr4 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr3 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr3 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr5 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr4 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr4 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr6 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr5 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr5 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr7 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr6 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr6 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr8 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr7 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr7 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr9 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr8 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr8 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr10 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr9 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr9 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr11 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr10 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr10 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr12 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr11 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr11 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr13 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr12 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr12 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr14 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr13 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr13 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr15 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr14 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr14 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr16 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr15 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr15 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr17 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr16 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr16 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr18 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr17 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr17 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr19 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr18 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr18 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
pr20 AS MATERIALIZED (SELECT x.video_id, 0.15000000000000002::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0.0) AS score
  FROM pr19 x LEFT JOIN (SELECT e.dst, sum(p.score / od.outdeg) AS s FROM fe e
     JOIN pr19 p ON p.video_id = e.src JOIN od ON od.src = e.src GROUP BY e.dst) c ON c.dst = x.video_id),
deltas AS (SELECT 1 AS k, max(abs(a.score - b.score)) AS ch FROM pr1 a JOIN pr0 b USING (video_id) UNION ALL SELECT 2 AS k, max(abs(a.score - b.score)) AS ch FROM pr2 a JOIN pr1 b USING (video_id) UNION ALL SELECT 3 AS k, max(abs(a.score - b.score)) AS ch FROM pr3 a JOIN pr2 b USING (video_id) UNION ALL SELECT 4 AS k, max(abs(a.score - b.score)) AS ch FROM pr4 a JOIN pr3 b USING (video_id) UNION ALL SELECT 5 AS k, max(abs(a.score - b.score)) AS ch FROM pr5 a JOIN pr4 b USING (video_id) UNION ALL SELECT 6 AS k, max(abs(a.score - b.score)) AS ch FROM pr6 a JOIN pr5 b USING (video_id) UNION ALL SELECT 7 AS k, max(abs(a.score - b.score)) AS ch FROM pr7 a JOIN pr6 b USING (video_id) UNION ALL SELECT 8 AS k, max(abs(a.score - b.score)) AS ch FROM pr8 a JOIN pr7 b USING (video_id) UNION ALL SELECT 9 AS k, max(abs(a.score - b.score)) AS ch FROM pr9 a JOIN pr8 b USING (video_id) UNION ALL SELECT 10 AS k, max(abs(a.score - b.score)) AS ch FROM pr10 a JOIN pr9 b USING (video_id) UNION ALL SELECT 11 AS k, max(abs(a.score - b.score)) AS ch FROM pr11 a JOIN pr10 b USING (video_id) UNION ALL SELECT 12 AS k, max(abs(a.score - b.score)) AS ch FROM pr12 a JOIN pr11 b USING (video_id) UNION ALL SELECT 13 AS k, max(abs(a.score - b.score)) AS ch FROM pr13 a JOIN pr12 b USING (video_id) UNION ALL SELECT 14 AS k, max(abs(a.score - b.score)) AS ch FROM pr14 a JOIN pr13 b USING (video_id) UNION ALL SELECT 15 AS k, max(abs(a.score - b.score)) AS ch FROM pr15 a JOIN pr14 b USING (video_id) UNION ALL SELECT 16 AS k, max(abs(a.score - b.score)) AS ch FROM pr16 a JOIN pr15 b USING (video_id) UNION ALL SELECT 17 AS k, max(abs(a.score - b.score)) AS ch FROM pr17 a JOIN pr16 b USING (video_id) UNION ALL SELECT 18 AS k, max(abs(a.score - b.score)) AS ch FROM pr18 a JOIN pr17 b USING (video_id) UNION ALL SELECT 19 AS k, max(abs(a.score - b.score)) AS ch FROM pr19 a JOIN pr18 b USING (video_id) UNION ALL SELECT 20 AS k, max(abs(a.score - b.score)) AS ch FROM pr20 a JOIN pr19 b USING (video_id)),
stop AS (SELECT coalesce(min(k), 20) AS k FROM deltas WHERE ch < 1e-07),
scores AS (SELECT video_id, score FROM (SELECT 1 AS k, video_id, score FROM pr1 UNION ALL SELECT 2 AS k, video_id, score FROM pr2 UNION ALL SELECT 3 AS k, video_id, score FROM pr3 UNION ALL SELECT 4 AS k, video_id, score FROM pr4 UNION ALL SELECT 5 AS k, video_id, score FROM pr5 UNION ALL SELECT 6 AS k, video_id, score FROM pr6 UNION ALL SELECT 7 AS k, video_id, score FROM pr7 UNION ALL SELECT 8 AS k, video_id, score FROM pr8 UNION ALL SELECT 9 AS k, video_id, score FROM pr9 UNION ALL SELECT 10 AS k, video_id, score FROM pr10 UNION ALL SELECT 11 AS k, video_id, score FROM pr11 UNION ALL SELECT 12 AS k, video_id, score FROM pr12 UNION ALL SELECT 13 AS k, video_id, score FROM pr13 UNION ALL SELECT 14 AS k, video_id, score FROM pr14 UNION ALL SELECT 15 AS k, video_id, score FROM pr15 UNION ALL SELECT 16 AS k, video_id, score FROM pr16 UNION ALL SELECT 17 AS k, video_id, score FROM pr17 UNION ALL SELECT 18 AS k, video_id, score FROM pr18 UNION ALL SELECT 19 AS k, video_id, score FROM pr19 UNION ALL SELECT 20 AS k, video_id, score FROM pr20) WHERE k = (SELECT k FROM stop))
SELECT row_number() OVER (ORDER BY score DESC, video_id)::BIGINT AS position, video_id, score
FROM scores ORDER BY score DESC, video_id LIMIT 10
