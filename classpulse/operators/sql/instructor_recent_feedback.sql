SELECT user_id, user_name, comment, meeting_id, instructor_grade, instructor, started_at, course, family, meeting_name
FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00'
