worded AS (
  SELECT course, content_grade <= 3 AS is_low, regexp_extract_all(lower(comment), '[\p{L}\p{M}\p{Nd}]+') AS w,
         row_number() OVER () AS id
  FROM clean
),
phrases AS (
  SELECT DISTINCT id, course, is_low, unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase
  FROM worded WHERE len(w) > 0
),
totals AS (
  SELECT course, count(*) FILTER (is_low) AS l, count(*) FILTER (NOT is_low) AS o FROM worded WHERE len(w) > 0 GROUP BY course
)
SELECT course, phrase, count(*) FILTER (is_low) AS low, count(*) FILTER (NOT is_low) AS other,
       ((count(*) FILTER (is_low) + 1) / (any_value(l) + 2)) / ((count(*) FILTER (NOT is_low) + 1) / (any_value(o) + 2)) AS lift
FROM phrases JOIN totals USING (course) GROUP BY course, phrase HAVING count(*) FILTER (is_low) > 0
