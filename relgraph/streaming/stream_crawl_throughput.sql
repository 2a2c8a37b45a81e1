SELECT file_seq, time_bucket(INTERVAL '10 minutes', fetched_at) AS window_start,
       time_bucket(INTERVAL '10 minutes', fetched_at) + INTERVAL '10 minutes' AS window_end, count(*) AS lines
FROM (SELECT DISTINCT file_seq, line_no, fetched_at FROM crawl_lines) GROUP BY 1, 2, 3
