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
l2 AS (SELECT DISTINCT file_seq, line_no, fetched_at FROM crawl_lines),
p AS (SELECT l2.file_seq, count(*) AS lines, count(DISTINCT rec.video_id) AS videos, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
      FROM l2 JOIN rec USING (file_seq, line_no) GROUP BY 1)
SELECT f.file_seq, f.depth, coalesce(p.lines, 0)::BIGINT AS lines, coalesce(p.videos, 0)::BIGINT AS videos, p.first_fetched, p.last_fetched,
       (epoch_us(f.finished_at) - epoch_us(f.started_at)) // 1000000 AS elapsed_seconds
FROM crawl_files f LEFT JOIN p USING (file_seq) WHERE f.format = 'tsv'
