SELECT cohort_id, CAST(count(DISTINCT user_id) AS BIGINT) AS learners, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions,
       round_even(avg(instructor_grade) * 100, 0) / 100 AS instructor_mean,
       round_even(avg(content_grade) * 100, 0) / 100 AS content_mean,
       CAST(count(*) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS BIGINT) AS responses_30d,
       round_even(avg(instructor_grade) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') * 100, 0) / 100 AS instructor_mean_30d,
       round_even(avg(content_grade) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') * 100, 0) / 100 AS content_mean_30d
FROM clean GROUP BY cohort_id
