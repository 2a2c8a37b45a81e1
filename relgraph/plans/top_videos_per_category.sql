SELECT category_key, position::INT AS position, video_id, views FROM (
  SELECT nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') AS category_key, video_id, views,
         row_number() OVER (PARTITION BY nullif(lower(replace(regexp_replace(category, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '&amp;', '&')), '') ORDER BY views DESC, video_id) AS position
  FROM video_nodes WHERE views IS NOT NULL) WHERE position <= 10
