WITH v AS (SELECT nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') AS category_key,
  CASE WHEN length = 0 THEN 0 WHEN length > 0 THEN CAST(rpad('1', length(CAST(length AS VARCHAR))::INT, '0') AS BIGINT) END AS length_band,
  CASE WHEN views = 0 THEN 0 WHEN views > 0 THEN CAST(rpad('1', length(CAST(views AS VARCHAR))::INT, '0') AS BIGINT) END AS views_band
  FROM video_nodes)
SELECT grouping(category_key) = 0 AS by_category, grouping(length_band) = 0 AS by_length, grouping(views_band) = 0 AS by_views,
  category_key, length_band, views_band, count(*) AS videos
FROM v GROUP BY CUBE (category_key, length_band, views_band)
