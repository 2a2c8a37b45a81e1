SELECT nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') AS category_key, count(*) AS videos, count(DISTINCT uploader) AS uploaders,
       sum(views)::BIGINT AS total_views, avg(rate) AS avg_rate
FROM video_nodes GROUP BY 1
