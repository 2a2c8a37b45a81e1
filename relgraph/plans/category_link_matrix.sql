WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
k AS (SELECT video_id, nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') AS ck FROM v)
SELECT ks.ck AS src_category, kd.ck AS dst_category, count(*) AS edges
FROM e JOIN k ks ON ks.video_id = e.src JOIN k kd ON kd.video_id = e.dst GROUP BY 1, 2
