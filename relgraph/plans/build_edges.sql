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
typed AS (SELECT file_seq, line_no,
       video_id,
       uploader,
       CASE WHEN regexp_matches(age, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS age,
       category,
       CASE WHEN regexp_matches(length, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(length, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS length,
       CASE WHEN regexp_matches(views, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(views, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS views,
       CASE WHEN regexp_matches(rate, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND isfinite(TRY_CAST(trim(rate) AS DOUBLE)) THEN TRY_CAST(trim(rate) AS DOUBLE) END AS rate,
       CASE WHEN regexp_matches(ratings, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(ratings, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS ratings,
       CASE WHEN regexp_matches(comments, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN (CASE WHEN regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN 0::BIGINT ELSE TRY_CAST(regexp_extract(comments, '^\s*([+-]?[0-9]*)', 1) AS BIGINT) END) END AS comments,
       related_ids
FROM rec),
win AS (SELECT * FROM typed WHERE video_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_seq DESC, line_no DESC) = 1),
tok AS (SELECT video_id AS src, unnest(string_split(related_ids, ',')) AS dst FROM win WHERE related_ids IS NOT NULL),
fe AS (SELECT DISTINCT src, dst FROM tok WHERE dst <> '' AND dst IN (SELECT video_id FROM win))
SELECT src, dst FROM fe
