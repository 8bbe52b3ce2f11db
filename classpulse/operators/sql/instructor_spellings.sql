spelled AS (
  SELECT instructor, count(*) AS responses,
         list_reduce((SELECT pairs FROM alias_list), lambda acc, a: replace(acc, lower(a.o), lower(a.n)),
                     regexp_replace(lower(instructor), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) AS person
  FROM clean GROUP BY instructor
),
people AS (
  SELECT s.person, count(DISTINCT c.meeting_id) AS person_sessions, avg(c.instructor_grade) AS mean
  FROM clean c JOIN spelled s USING (instructor) GROUP BY s.person
)
SELECT s.instructor, s.person,
       first_value(s.instructor) OVER (PARTITION BY s.person ORDER BY s.responses DESC, s.instructor) AS merged_into,
       s.responses, count(*) OVER (PARTITION BY s.person) AS spellings, p.person_sessions,
       round_even(p.mean * 100, 0) / 100 AS person_mean
FROM spelled s JOIN people p USING (person)
