raw_texts AS (
  SELECT 'course_rules' AS rule_set, c.meeting_name AS txt, lower(any_value(n.normalised)) AS lc, c.responses
  FROM (SELECT meeting_name, count(*) AS responses FROM clean GROUP BY meeting_name) c JOIN names n USING (meeting_name)
  GROUP BY c.meeting_name, c.responses
  UNION ALL
  SELECT 'role_rules', instructor, lower(instructor), count(*) FROM clean GROUP BY instructor
),
matched AS (
  SELECT t.*, r.priority, r.value,
         first_value(r.priority) OVER w AS first_priority, first_value(r.value) OVER w AS first_value
  FROM raw_texts t LEFT JOIN rule_rows r ON r.rule_set = t.rule_set AND contains(t.lc, lower(r.pattern))
  WINDOW w AS (PARTITION BY t.rule_set, t.txt ORDER BY r.priority ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
all_rules AS (
  SELECT rule_set, priority, pattern, value FROM rule_rows WHERE rule_set IN ('course_rules', 'role_rules')
  UNION ALL SELECT 'course_rules', NULL, NULL, NULL
  UNION ALL SELECT 'role_rules', NULL, NULL, NULL
)
SELECT a.rule_set, a.priority, a.pattern, a.value,
       count(m.txt) FILTER (m.priority IS NOT DISTINCT FROM m.first_priority) AS texts,
       coalesce(sum(m.responses) FILTER (m.priority IS NOT DISTINCT FROM m.first_priority), 0)::BIGINT AS responses,
       count(m.txt) FILTER (m.priority <> m.first_priority AND m.value IS DISTINCT FROM m.first_value) AS shadowed
FROM all_rules a LEFT JOIN matched m ON m.rule_set = a.rule_set AND m.priority IS NOT DISTINCT FROM a.priority
GROUP BY a.rule_set, a.priority, a.pattern, a.value
