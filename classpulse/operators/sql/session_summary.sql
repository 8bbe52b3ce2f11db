recent AS (
  SELECT * FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00'
),
firsts AS (
  SELECT meeting_id,
         arg_min(started_at, (started_at, user_id, meeting_name)) AS started_at,
         arg_min(course, (started_at, user_id, meeting_name)) AS course,
         arg_min(instructor, (started_at, user_id, meeting_name)) AS instructor,
         round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
         list(instructor_grade ORDER BY started_at, user_id, meeting_name) AS grades,
         coalesce(list(comment ORDER BY started_at, user_id, meeting_name)
                  FILTER (WHERE len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3), []) AS comments,
         CAST(count(*) AS BIGINT) AS responses
  FROM recent GROUP BY meeting_id
)
SELECT meeting_id, started_at, course,
       CASE WHEN contains(instructor, '@')
            THEN array_to_string(list_transform(string_split(split_part(instructor, '@', 1), '.'),
                                                lambda p: upper(left(p, 1)) || lower(substr(p, 2))), ' ')
            ELSE array_to_string(list_transform(regexp_extract_all(instructor, '[^\p{L}]*\p{L}*'),
                                                lambda p: regexp_extract(p, '^[^\p{L}]*') ||
                                                          upper(left(substr(p, length(regexp_extract(p, '^[^\p{L}]*')) + 1), 1)) ||
                                                          lower(substr(p, length(regexp_extract(p, '^[^\p{L}]*')) + 2))), '')
       END AS display_name,
       mean, grades, comments, responses, 'https://lms.example.org/meeting/' || meeting_id AS link
FROM firsts
