SELECT i.instructor, CAST(1 + coalesce(r.run, 0) AS BIGINT) AS streak
FROM (SELECT DISTINCT instructor FROM clean) i
LEFT JOIN (
  SELECT instructor, count(*) FILTER (WHERE period = pos) AS run
  FROM (SELECT instructor, period, row_number() OVER (PARTITION BY instructor ORDER BY period) AS pos
        FROM (SELECT instructor, period
              FROM (SELECT c.instructor, c.meeting_id, c.instructor_grade, p.period
                    FROM clean c,
                         LATERAL (SELECT CAST(floor(epoch(TIMESTAMP '2024-06-30 12:00:00' - c.started_at) / 2592000) AS BIGINT) AS k) kk,
                         LATERAL (SELECT unnest(list_filter([
                                     CASE WHEN kk.k >= 1 THEN kk.k END,
                                     CASE WHEN kk.k >= 2 AND epoch(TIMESTAMP '2024-06-30 12:00:00' - c.started_at) = kk.k * 2592000 THEN kk.k - 1 END],
                                     lambda x: x IS NOT NULL)) AS period) p)
              GROUP BY instructor, period
              HAVING round_even(avg(instructor_grade) * 100, 0) / 100 < 4.8 AND count(DISTINCT meeting_id) >= 2))
  GROUP BY instructor) r ON r.instructor = i.instructor
