negatives AS (
  SELECT * FROM clean
  WHERE started_at >= TIMESTAMP '2024-06-23 12:00:00' AND content_grade <= 3
    AND len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3
)
SELECT course,
       CAST(row_number() OVER (PARTITION BY course ORDER BY started_at DESC, user_id, meeting_id) AS BIGINT) AS card_no,
       replace(regexp_replace(comment, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g'), chr(10), ' ') AS comment,
       strftime(started_at, '%d/%m %H:%M') AS date_label,
       CAST(content_grade AS VARCHAR) || '/5' AS grade_label,
       instructor, user_name,
       CASE WHEN meeting_id = 0 THEN '#' ELSE 'https://lms.example.org/meeting/' || meeting_id END AS session_link,
       CASE WHEN user_id = 0 THEN '#' ELSE 'https://lms.example.org/user/' || user_id END AS user_link
FROM negatives
