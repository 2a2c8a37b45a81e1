SELECT DISTINCT file_seq, line_no, fetched_at, line FROM crawl_lines
