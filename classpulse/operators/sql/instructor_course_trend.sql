SELECT instructor, course, period, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
       CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS responses
FROM (SELECT c.instructor, c.course, c.meeting_id, c.instructor_grade, p.period
      FROM clean c,
           LATERAL (SELECT CAST(floor(epoch(TIMESTAMP '2024-06-30 12:00:00' - c.started_at) / 2592000) AS BIGINT) AS k) kk,
           LATERAL (SELECT unnest(list_distinct(list_filter([
                       CASE WHEN c.started_at >= TIMESTAMP '2024-05-31 12:00:00' THEN 0 END,
                       CASE WHEN kk.k >= 1 THEN kk.k END,
                       CASE WHEN kk.k >= 2 AND epoch(TIMESTAMP '2024-06-30 12:00:00' - c.started_at) = kk.k * 2592000 THEN kk.k - 1 END],
                       lambda x: x IS NOT NULL))) AS period) p)
GROUP BY instructor, course, period
