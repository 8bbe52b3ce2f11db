course_means AS (
  SELECT course, round_even(avg(content_grade) * 100, 0) / 100 AS mean FROM clean GROUP BY course
),
official_courses AS (
  SELECT DISTINCT value AS course FROM rule_rows WHERE rule_set = 'course_rules'
),
department_rows AS (
  SELECT DISTINCT k.pattern AS course, e.v AS department
  FROM rule_keys k, LATERAL (SELECT unnest(CAST(json_extract(k.content, '$."' || k.pattern || '"') AS VARCHAR[])) AS v) e
  WHERE k.rule_set = 'departments'
),
catalog AS (
  SELECT coalesce(d.department, 'Non assigné') AS department, m.course, true AS official, m.mean
  FROM course_means m JOIN official_courses o USING (course) LEFT JOIN department_rows d ON d.course = m.course
  UNION ALL
  SELECT NULL, m.course, false, m.mean
  FROM course_means m WHERE m.course NOT IN (SELECT course FROM official_courses)
)
SELECT department, course, official, mean,
       CAST(row_number() OVER (ORDER BY CASE WHEN department IS NULL THEN 2 WHEN department = 'Non assigné' THEN 1 ELSE 0 END,
                                        department, mean DESC, course) AS BIGINT) AS position
FROM catalog
