WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
k AS (SELECT video_id, nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') AS ck FROM v),
p AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e) WHERE a <> b),
votes AS (SELECT p.a, kb.ck, count(*) AS n FROM p JOIN k ka ON ka.video_id = p.a JOIN k kb ON kb.video_id = p.b
          WHERE ka.ck IS NULL AND kb.ck IS NOT NULL GROUP BY 1, 2),
best AS (SELECT a, ck, n FROM votes QUALIFY row_number() OVER (PARTITION BY a ORDER BY n DESC, ck) = 1)
SELECT k.video_id, best.ck AS suggested, coalesce(best.n, 0)::BIGINT AS votes
FROM k LEFT JOIN best ON best.a = k.video_id WHERE k.ck IS NULL
