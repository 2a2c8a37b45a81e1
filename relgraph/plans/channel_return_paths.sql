WITH e AS (SELECT DISTINCT l.src, l.dst FROM related_links l
      WHERE l.src IN (SELECT video_id FROM video_nodes) AND l.dst IN (SELECT video_id FROM video_nodes))
SELECT a.src AS start_id, a.dst AS via_id, b.dst AS end_id, s.uploader, v.uploader AS via_uploader
FROM e a JOIN e b ON a.dst = b.src JOIN video_nodes s ON s.video_id = a.src
JOIN video_nodes v ON v.video_id = a.dst JOIN video_nodes t ON t.video_id = b.dst
WHERE s.uploader = t.uploader AND s.uploader <> v.uploader
