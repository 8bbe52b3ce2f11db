SELECT meeting_id,
       arg_min(course, (started_at, user_id, meeting_name)) AS course,
       arg_min(instructor, (started_at, user_id, meeting_name)) AS instructor,
       min(started_at) AS started_at, CAST(count(*) AS BIGINT) AS responses,
       round_even(avg(instructor_grade) * 100, 0) / 100 AS instructor_mean,
       round_even(avg(content_grade) * 100, 0) / 100 AS content_mean,
       CAST(count(*) FILTER (WHERE len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3) AS BIGINT) AS commented
FROM clean GROUP BY meeting_id
