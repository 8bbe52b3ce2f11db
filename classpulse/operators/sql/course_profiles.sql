stats AS (
  SELECT course, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS responses,
         round_even(avg(content_grade) * 100, 0) / 100 AS mean,
         CAST(count(DISTINCT meeting_id) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS BIGINT) AS sessions_30d,
         CAST(count(*) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS BIGINT) AS responses_30d,
         round_even(avg(content_grade) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') * 100, 0) / 100 AS mean_30d
  FROM clean GROUP BY course
),
ranks AS (
  SELECT course, CAST(row_number() OVER (ORDER BY mean DESC, course) AS BIGINT) AS rank FROM stats WHERE sessions >= 10
),
ranks_30d AS (
  SELECT course, CAST(row_number() OVER (ORDER BY mean_30d DESC, course) AS BIGINT) AS rank_30d FROM stats WHERE sessions_30d > 0
),
best AS (
  SELECT course, arg_min(instructor, pos) AS best_instructor
  FROM (SELECT course, instructor, row_number() OVER (PARTITION BY course ORDER BY mean DESC, instructor) AS pos
        FROM (SELECT course, instructor, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean FROM clean GROUP BY course, instructor))
  GROUP BY course
)
SELECT s.course, s.sessions, s.responses, s.mean, r.rank, s.sessions_30d, s.responses_30d, s.mean_30d, r30.rank_30d,
       b.best_instructor
FROM stats s LEFT JOIN ranks r USING (course) LEFT JOIN ranks_30d r30 USING (course) LEFT JOIN best b USING (course)
