WITH v AS (SELECT * FROM video_nodes WHERE video_id IS NOT NULL),
e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM v) AND l.dst IN (SELECT video_id FROM v)),
l AS (SELECT us.uploader, e.src, e.dst, ud.uploader AS du FROM e JOIN v us ON us.video_id = e.src JOIN v ud ON ud.video_id = e.dst
      WHERE us.uploader IS NOT NULL),
s AS (SELECT uploader, count(*) FILTER (WHERE du = uploader AND src <> dst) AS self_links, count(*) AS out_edges FROM l GROUP BY uploader)
SELECT uploader, self_links, self_links / out_edges AS share FROM s WHERE self_links > 0
