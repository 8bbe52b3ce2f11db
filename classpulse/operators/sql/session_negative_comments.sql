SELECT family, user_id, meeting_name, meeting_id, user_name, instructor, started_at, content_grade, comment, course,
       CAST(row_number() OVER (PARTITION BY meeting_id ORDER BY started_at DESC, user_id, family, meeting_name) AS BIGINT) AS position
FROM clean
WHERE started_at >= TIMESTAMP '2024-06-23 12:00:00' AND content_grade <= 3
  AND len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) >= 3
