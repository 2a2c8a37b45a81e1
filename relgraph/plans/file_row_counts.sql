WITH t AS (SELECT file_seq, count(*) AS n FROM (SELECT DISTINCT file_seq, line_no FROM crawl_lines) GROUP BY 1),
c AS (SELECT file_seq, count(*) AS n FROM (SELECT DISTINCT file_seq, line_no, line FROM crawl_csv_lines)
      WHERE regexp_replace(line, '\r$', '') <> 'video ID,uploader,age,category,length,views,rate,ratings,comments,related IDs' GROUP BY 1)
SELECT f.file_seq, f.format, coalesce(CASE WHEN f.format = 'tsv' THEN t.n ELSE c.n END, 0)::BIGINT AS rows
FROM crawl_files f LEFT JOIN t USING (file_seq) LEFT JOIN c USING (file_seq)
