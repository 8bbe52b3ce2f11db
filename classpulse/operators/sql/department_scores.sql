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
  SELECT coalesce(d.department, 'Non assigné') AS department, m.course, m.mean
  FROM course_means m JOIN official_courses o USING (course) LEFT JOIN department_rows d ON d.course = m.course
),
sums AS (
  SELECT department, CAST(count(*) AS BIGINT) AS courses,
         coalesce(list(mean ORDER BY mean DESC) FILTER (WHERE mean > 0), []) AS pos
  FROM catalog GROUP BY department
),
raw_scores AS (
  SELECT department, courses,
         CASE WHEN len(pos) > 0 THEN list_reduce(pos, lambda a, b: a + b) / len(pos) END AS x
  FROM sums
),
-- Nearest two-decimal value to the exact binary x, exact ties to even: x * 100 with its exact
-- rounding error (two-product with a Veltkamp split) decides products that land on .5.
split AS (
  SELECT department, courses, x, x * 100 AS p, (x * 134217729.0) - ((x * 134217729.0) - x) AS hi
  FROM raw_scores
),
scored AS (
  SELECT department, courses,
         CASE WHEN x IS NULL THEN 0.0
              WHEN p - floor(p) = 0.5 AND ((hi * 100 - p) + (x - hi) * 100) > 0 THEN ceil(p) / 100
              WHEN p - floor(p) = 0.5 AND ((hi * 100 - p) + (x - hi) * 100) < 0 THEN floor(p) / 100
              ELSE round_even(p, 0) / 100 END AS score
  FROM split
),
bounds AS (
  SELECT min(score) FILTER (WHERE score > 0) AS lo, max(score) FILTER (WHERE score > 0) AS hi FROM scored
)
SELECT department, courses, score,
       CASE WHEN score > 0 THEN CAST(floor(CASE WHEN hi = lo THEN 0.5 ELSE (score - lo) / (hi - lo) END * 120) AS BIGINT) END AS hue
FROM scored, bounds
