WITH csv_l AS (SELECT DISTINCT file_seq, line_no, line FROM crawl_csv_lines),
csv_b AS (SELECT file_seq, line_no, regexp_replace(line, '\r$', '') AS body FROM csv_l),
csv_s AS (SELECT file_seq, line_no, regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM csv_b
          WHERE body <> 'video ID,uploader,age,category,length,views,rate,ratings,comments,related IDs'),
csv_f AS (SELECT file_seq, line_no, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f FROM csv_s),
csv_r AS (SELECT file_seq, line_no, nullif(f[1], '') AS video_id, nullif(f[2], '') AS uploader, nullif(f[3], '') AS age, nullif(f[4], '') AS category, nullif(f[5], '') AS length, nullif(f[6], '') AS views, nullif(f[7], '') AS rate, nullif(f[8], '') AS ratings, nullif(f[9], '') AS comments, nullif(f[10], '') AS related_ids FROM csv_f)
SELECT * FROM csv_r
