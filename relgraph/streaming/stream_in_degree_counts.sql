SELECT dst, count(DISTINCT src) AS in_degree FROM related_links GROUP BY dst
