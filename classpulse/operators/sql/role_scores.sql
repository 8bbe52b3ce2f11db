SELECT role, CAST(count(DISTINCT instructor) AS BIGINT) AS instructors,
       CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS responses,
       round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
       CAST(count(*) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS BIGINT) AS responses_30d,
       round_even(avg(instructor_grade) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') * 100, 0) / 100 AS mean_30d
FROM clean GROUP BY role
