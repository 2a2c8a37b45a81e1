SELECT video_id, unnest(string_split(related_ids, ',')) AS related_id FROM video_nodes WHERE related_ids IS NOT NULL
