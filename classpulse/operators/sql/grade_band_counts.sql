SELECT instructor, band, CAST(count(*) AS BIGINT) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY instructor) AS share
FROM (SELECT instructor, CASE WHEN content_grade <= 2 THEN 'low' WHEN content_grade = 3 THEN 'mid' ELSE 'high' END AS band
      FROM clean)
GROUP BY instructor, band
