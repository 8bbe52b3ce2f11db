negatives AS (
  SELECT * FROM clean
  WHERE started_at >= TIMESTAMP '2024-06-23 12:00:00' AND content_grade <= 3
    AND len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3
),
by_course AS (
  SELECT course, CAST(count(*) AS BIGINT) AS negatives,
         list({'meeting_id': meeting_id, 'started_at': started_at, 'instructor': instructor, 'comment': comment,
               'user_name': user_name, 'user_id': user_id, 'content_grade': content_grade}
              ORDER BY started_at DESC, user_id, meeting_id) AS records
  FROM negatives GROUP BY course
),
sessions AS (
  SELECT course, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions_30d
  FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00' GROUP BY course
)
SELECT b.course, b.negatives, coalesce(s.sessions_30d, 0) AS sessions_30d, b.records,
       CAST(row_number() OVER (ORDER BY b.negatives DESC, b.course) AS BIGINT) AS position
FROM by_course b LEFT JOIN sessions s USING (course)
