track_levels AS (
  SELECT 'TECHFORALL' AS track, '0' AS level
  UNION ALL
  SELECT t, l FROM (VALUES ('AI'), ('CYBERSECURITY'), ('DATAANALYSIS'), ('NOCODE'), ('PROGRAMING')) a(t),
                   (VALUES ('1'), ('2'), ('3')) b(l)
),
grid AS (
  SELECT t AS track, CAST(NULL AS VARCHAR) AS level, CAST(NULL AS BIGINT) AS lab
  FROM (VALUES ('AI'), ('CYBERSECURITY'), ('TECHFORALL'), ('DATAANALYSIS'), ('NOCODE'), ('PROGRAMING')) x(t)
  UNION ALL SELECT track, level, NULL FROM track_levels
  UNION ALL SELECT track, level, lab FROM track_levels, (VALUES (1), (2), (3), (4)) y(lab)
),
leveled AS (
  SELECT track, course, content_grade,
         CASE WHEN contains(course, 'N0') THEN '0' WHEN contains(course, 'N1') THEN '1'
              WHEN contains(course, 'N2') THEN '2' WHEN contains(course, 'N3') THEN '3' ELSE '-1' END AS level
  FROM clean WHERE track <> 'Not TechAway'
),
cells AS (
  SELECT g.track, g.level, g.lab,
         CASE WHEN g.level IS NULL THEN (SELECT round_even(avg(content_grade) * 100, 0) / 100 FROM leveled l WHERE l.track = g.track)
              WHEN g.lab IS NULL THEN (SELECT round_even(avg(content_grade) * 100, 0) / 100 FROM leveled l
                                       WHERE l.track = g.track AND l.level = g.level)
              ELSE (SELECT round_even(avg(content_grade) * 100, 0) / 100 FROM clean c
                    WHERE c.course = g.track || '-N' || g.level || ' - TP ' || g.lab) END AS mean
  FROM grid g
)
SELECT track, level, lab, mean,
       CASE WHEN mean IS NULL THEN '-'
            WHEN lab IS NOT NULL THEN printf('%.2f', mean) || '/5'
            ELSE printf('%.2f', least(greatest(mean, 1.0), 5.0)) || '/5' END AS label,
       CASE WHEN mean IS NULL THEN NULL
            ELSE CAST(round_even(least(greatest(mean, 1.0), 5.0) / 5 * 120, 0) AS BIGINT) END AS gauge,
       CASE WHEN mean IS NULL THEN 0.0 ELSE least(greatest(mean, 0.0), 5.0) / 5 * 100 END AS fill_pct
FROM cells
