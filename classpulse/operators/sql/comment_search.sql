SELECT user_id, user_name, instructor, meeting_id, started_at, content_grade, comment, course, family, meeting_name,
       CAST(row_number() OVER (ORDER BY started_at DESC, user_id, meeting_id, family, meeting_name) AS BIGINT) AS position
FROM clean
WHERE started_at BETWEEN TIMESTAMP '2024-05-31 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00'
  AND content_grade IN (1, 2, 3)
  AND len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3
