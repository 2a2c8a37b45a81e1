WITH pl AS (SELECT file_seq, line_no, count(*) AS copies, any_value(line) AS line FROM crawl_lines GROUP BY 1, 2),
sp AS (SELECT file_seq, nullif(string_split(regexp_replace(line, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(9))[1], '') AS video_id FROM pl),
pi AS (SELECT file_seq, count(*) AS videos, count(*) FILTER (WHERE n > 1) AS repeated_ids FROM
       (SELECT file_seq, video_id, count(*) AS n FROM sp WHERE video_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
pf AS (SELECT file_seq, sum(copies) AS rows, count(*) AS lines FROM pl GROUP BY 1)
SELECT pf.file_seq, pf.rows::BIGINT AS rows, pf.lines::BIGINT AS lines, (pf.rows - pf.lines)::BIGINT AS redelivered,
       coalesce(pi.videos, 0)::BIGINT AS videos, coalesce(pi.repeated_ids, 0)::BIGINT AS repeated_ids
FROM pf LEFT JOIN pi USING (file_seq)
