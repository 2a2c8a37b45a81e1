WITH csv_l AS (SELECT DISTINCT file_seq, line_no, line FROM crawl_csv_lines),
csv_b AS (SELECT file_seq, line_no, regexp_replace(line, '\r$', '') AS body FROM csv_l),
csv_s AS (SELECT file_seq, line_no, regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM csv_b
          WHERE body <> 'video ID,uploader,age,category,length,views,rate,ratings,comments,related IDs'),
csv_f AS (SELECT file_seq, line_no, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f FROM csv_s),
csv_r AS (SELECT file_seq, line_no, nullif(f[1], '') AS video_id, nullif(f[2], '') AS uploader, nullif(f[3], '') AS age, nullif(f[4], '') AS category, nullif(f[5], '') AS length, nullif(f[6], '') AS views, nullif(f[7], '') AS rate, nullif(f[8], '') AS ratings, nullif(f[9], '') AS comments, nullif(f[10], '') AS related_ids FROM csv_f),
ty AS (SELECT file_seq, line_no, video_id, uploader, CASE WHEN regexp_matches(age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS age, category, CASE WHEN regexp_matches(length, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS length, CASE WHEN regexp_matches(views, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS views, CASE WHEN regexp_matches(rate, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND isfinite(TRY_CAST(trim(rate) AS DOUBLE)) THEN TRY_CAST(trim(rate) AS DOUBLE) END AS rate, CASE WHEN regexp_matches(ratings, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS ratings, CASE WHEN regexp_matches(comments, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS comments, related_ids FROM csv_r)
SELECT video_id, uploader, age, category, length, views, rate, ratings, comments, related_ids FROM ty WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_seq DESC, line_no DESC) = 1
