WITH lines AS (SELECT DISTINCT file_seq, line_no, line FROM crawl_lines),
split AS (SELECT file_seq, line_no, string_split(regexp_replace(line, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9)) AS f FROM lines),
rec AS (SELECT file_seq, line_no,
       nullif(f[1], '') AS video_id,
       nullif(f[2], '') AS uploader,
       nullif(f[3], '') AS age,
       nullif(f[4], '') AS category,
       nullif(f[5], '') AS length,
       nullif(f[6], '') AS views,
       nullif(f[7], '') AS rate,
       nullif(f[8], '') AS ratings,
       nullif(f[9], '') AS comments,
       nullif(array_to_string(f[10:], ','), '') AS related_ids
FROM split),
sz AS (SELECT r.*, len(s.f) AS n, l.line FROM rec r JOIN split s USING (file_seq, line_no) JOIN lines l USING (file_seq, line_no)),
q AS (SELECT file_seq, line_no, CASE WHEN video_id IS NULL THEN 'no_id' WHEN n BETWEEN 2 AND 8 THEN 'short'
                                      WHEN (age IS NOT NULL AND (CASE WHEN regexp_matches(age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END) IS NULL) OR (length IS NOT NULL AND (CASE WHEN regexp_matches(length, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END) IS NULL) OR (views IS NOT NULL AND (CASE WHEN regexp_matches(views, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END) IS NULL) OR (rate IS NOT NULL AND (CASE WHEN regexp_matches(rate, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND isfinite(TRY_CAST(trim(rate) AS DOUBLE)) THEN TRY_CAST(trim(rate) AS DOUBLE) END) IS NULL) OR (ratings IS NOT NULL AND (CASE WHEN regexp_matches(ratings, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END) IS NULL) OR (comments IS NOT NULL AND (CASE WHEN regexp_matches(comments, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END) IS NULL) THEN 'bad_number' END AS reason, line FROM sz)
SELECT * FROM q WHERE reason IS NOT NULL
