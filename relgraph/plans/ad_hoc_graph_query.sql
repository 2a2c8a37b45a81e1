SELECT v.video_id, (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM related_links) WHERE src = v.video_id AND dst IN (SELECT video_id FROM video_nodes)) AS outgoing_degree,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM related_links) WHERE dst = v.video_id AND src IN (SELECT video_id FROM video_nodes)) AS incoming_degree
FROM video_nodes v
