SELECT count(DISTINCT video_id) AS node_count FROM video_nodes
