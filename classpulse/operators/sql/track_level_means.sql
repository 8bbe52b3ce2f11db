SELECT track, level, round_even(avg(content_grade) * 100, 0) / 100 AS mean, CAST(count(*) AS BIGINT) AS responses
FROM (SELECT track, content_grade,
             CASE WHEN contains(course, 'N0') THEN '0' WHEN contains(course, 'N1') THEN '1'
                  WHEN contains(course, 'N2') THEN '2' WHEN contains(course, 'N3') THEN '3' ELSE '-1' END AS level
      FROM clean WHERE track <> 'Not TechAway')
GROUP BY GROUPING SETS ((track), (track, level))
