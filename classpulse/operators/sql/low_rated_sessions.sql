SELECT meeting_id, course, instructor, started_at, mean, responses,
       CAST(row_number() OVER (ORDER BY mean, responses DESC, meeting_id) AS BIGINT) AS position
FROM (SELECT meeting_id, avg(content_grade) AS mean, CAST(count(*) AS BIGINT) AS responses,
             arg_min(course, (started_at, user_id, meeting_name)) AS course,
             arg_min(instructor, (started_at, user_id, meeting_name)) AS instructor,
             min(started_at) AS started_at
      FROM clean
      WHERE started_at >= TIMESTAMP '2024-06-23 12:00:00'
        AND len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) >= 3
      GROUP BY meeting_id)
WHERE mean < 4
