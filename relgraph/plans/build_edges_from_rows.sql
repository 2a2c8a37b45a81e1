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
t2 AS (SELECT video_id AS src, unnest(string_split(related_ids, ',')) AS dst FROM rec WHERE video_id IS NOT NULL AND related_ids IS NOT NULL)
SELECT DISTINCT src, dst FROM t2 WHERE dst <> '' AND dst IN (SELECT video_id FROM rec WHERE video_id IS NOT NULL)
