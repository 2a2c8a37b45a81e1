WITH e AS (SELECT DISTINCT src, dst FROM related_links)
SELECT s.uploader AS src_uploader, d.uploader AS dst_uploader, count(*) AS edges
FROM e JOIN video_nodes s ON s.video_id = e.src JOIN video_nodes d ON d.video_id = e.dst
WHERE s.uploader IS NOT NULL AND d.uploader IS NOT NULL GROUP BY 1, 2
