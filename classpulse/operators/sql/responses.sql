-- Responses and clean responses from survey_answers and rule_files.
-- Null tokens: the values a pandas CSV reader takes for missing.
WITH rule_keys AS (
  SELECT regexp_replace(regexp_replace(f.file_name, '^.*/', ''), '\.json$', '') AS rule_set,
         k.pattern, k.priority, f.content
  FROM rule_files f,
       LATERAL (SELECT unnest(json_keys(f.content)) AS pattern,
                       unnest(range(len(json_keys(f.content)))) AS priority) k
),
rule_rows AS (
  SELECT rule_set, pattern, priority,
         json_extract_string(content, '$."' || pattern || '"') AS value
  FROM rule_keys
  WHERE rule_set <> 'departments'
),
alias_list AS (
  SELECT coalesce(list({'o': pattern, 'n': value} ORDER BY priority), []) AS pairs
  FROM rule_rows WHERE rule_set = 'domain_aliases'
),
lines AS (
  SELECT family, locale, export_file, line_no, user_id, cohort_id, meeting_id,
         CASE WHEN survey_answer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_answer_date END AS survey_answer_date,
         CASE WHEN meeting_start_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE meeting_start_date END AS meeting_start_date,
         CASE WHEN user_fullname IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE user_fullname END AS user_fullname,
         CASE WHEN question_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE question_id END AS question_id,
         CASE WHEN answer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE answer END AS answer,
         CASE WHEN meeting_animator IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE meeting_animator END AS meeting_animator,
         CASE WHEN meeting_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE meeting_name END AS meeting_name
  FROM survey_answers
),
fallback AS (
  SELECT family FROM lines GROUP BY family
  HAVING avg(CASE WHEN meeting_start_date IS NULL THEN 1.0 ELSE 0.0 END) > 0.9
),
prep AS (
  SELECT l.family, l.user_id, coalesce(l.meeting_name, 'Missing') AS meeting_name,
         l.locale AS language, l.cohort_id, l.user_fullname AS user_name,
         list_reduce((SELECT pairs FROM alias_list), lambda acc, a: replace(acc, a.o, a.n),
                     coalesce(l.meeting_animator, 'Missing')) AS instructor,
         l.meeting_id,
         coalesce(CASE WHEN fb.family IS NOT NULL THEN l.survey_answer_date ELSE l.meeting_start_date END,
                  '01/01/1970 00:00') AS start_text,
         q.value AS answer_type, l.answer,
         row_number() OVER (ORDER BY CASE l.locale WHEN 'FR' THEN 0 WHEN 'EN' THEN 1 ELSE 2 END,
                                     l.export_file, l.line_no) AS ord
  FROM lines l
  LEFT JOIN fallback fb ON fb.family = l.family
  LEFT JOIN (SELECT pattern, value FROM rule_rows WHERE rule_set = 'question_map') q ON q.pattern = l.question_id
  WHERE l.user_id IS NOT NULL
),
grp AS (
  SELECT family, user_id, meeting_name,
         arg_min(language, ord) FILTER (WHERE language IS NOT NULL) AS language,
         arg_min(cohort_id, ord) FILTER (WHERE cohort_id IS NOT NULL) AS cohort_id,
         arg_min(user_name, ord) FILTER (WHERE user_name IS NOT NULL) AS user_name,
         arg_min(instructor, ord) FILTER (WHERE instructor IS NOT NULL) AS instructor,
         arg_min(meeting_id, ord) FILTER (WHERE meeting_id IS NOT NULL) AS meeting_id,
         arg_min(start_text, ord) FILTER (WHERE start_text IS NOT NULL) AS start_text,
         arg_min(answer, ord) FILTER (WHERE answer_type = 'instructor_grade' AND answer IS NOT NULL) AS ig_first,
         coalesce(bool_or(answer_type = 'instructor_grade'), false) AS ig_present,
         arg_min(answer, ord) FILTER (WHERE answer_type = 'content_grade' AND answer IS NOT NULL) AS ct_first,
         coalesce(bool_or(answer_type = 'content_grade'), false) AS ct_present,
         arg_min(answer, ord) FILTER (WHERE answer_type = 'comment' AND answer IS NOT NULL) AS cm_first,
         coalesce(bool_or(answer_type = 'comment'), false) AS cm_present
  FROM prep GROUP BY family, user_id, meeting_name
),
shaped AS (
  SELECT family, language, cohort_id, user_id, user_name, instructor, meeting_name, meeting_id,
         CASE WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
              THEN try_strptime(start_text, '%d/%m/%Y %H:%M') END AS started_at,
         coalesce(ig_first, '') AS ig_text,
         CASE WHEN ct_present THEN coalesce(ct_first, '') ELSE coalesce(ig_first, '') END AS ct_text,
         CASE WHEN cm_present THEN coalesce(cm_first, '') ELSE '' END AS comment
  FROM grp WHERE ig_present
),
typed AS (
  SELECT family, language, cohort_id, user_id, user_name, instructor, meeting_name, meeting_id, started_at,
         CASE WHEN regexp_full_match(regexp_replace(ig_text, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)')
              THEN TRY_CAST(regexp_replace(ig_text, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS DOUBLE) END AS instructor_grade,
         CASE WHEN regexp_full_match(regexp_replace(ct_text, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)')
              THEN TRY_CAST(regexp_replace(ct_text, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS DOUBLE) END AS content_grade,
         comment
  FROM shaped
  WHERE language IS NOT NULL AND cohort_id IS NOT NULL AND user_name IS NOT NULL AND instructor IS NOT NULL
    AND meeting_id IS NOT NULL AND started_at IS NOT NULL
),
names AS (
  SELECT meeting_name, nn,
         replace(replace(replace(replace(replace(replace(replace(nn,
           'TECHAWAY-AI-L', 'TECHAWAY-AI-N'), 'TECHAWAY-CYBERSECURITY-L', 'TECHAWAY-CYBERSECURITY-N'),
           'TECHAWAY-TECHFORALL-L', 'TECHAWAY-TECHFORALL-N'), 'TECHAWAY-DATAANALYSIS-L', 'TECHAWAY-DATAANALYSIS-N'),
           'TECHAWAY-NOCODE-L', 'TECHAWAY-NOCODE-N'), 'TECHAWAY-PROGRAMING-L', 'TECHAWAY-PROGRAMING-N'),
           'TECHAWAY-PROGRAMMING-L', 'TECHAWAY-PROGRAMMING-N') AS normalised
  FROM (SELECT DISTINCT meeting_name,
               CASE WHEN contains(meeting_name, '-OPT1') THEN replace(meeting_name, '-OPT1', '')
                    ELSE replace(meeting_name, '-OPT2', '') END AS nn
        FROM typed)
),
course_map AS (
  SELECT n.meeting_name,
         coalesce(arg_min(r.value, r.priority), any_value(n.normalised)) AS course
  FROM names n
  LEFT JOIN (SELECT * FROM rule_rows WHERE rule_set = 'course_rules') r
    ON contains(lower(n.normalised), lower(r.pattern))
  GROUP BY n.meeting_name
),
course_track AS (
  SELECT meeting_name, course,
         CASE WHEN contains(course, 'AI') THEN 'AI'
              WHEN contains(course, 'CYBERSECURITY') THEN 'CYBERSECURITY'
              WHEN contains(course, 'TECHFORALL') THEN 'TECHFORALL'
              WHEN contains(course, 'DATAANALYSIS') THEN 'DATAANALYSIS'
              WHEN contains(course, 'NOCODE') THEN 'NOCODE'
              WHEN contains(course, 'PROGRAMING') THEN 'PROGRAMING'
              WHEN contains(course, 'PROGRAMMING') THEN 'PROGRAMING'
              WHEN contains(course, 'Examen blanc') THEN 'Examen blanc'
              ELSE 'Not TechAway' END AS track,
         CASE WHEN contains(course, 'N0') THEN '0' WHEN contains(course, 'N1') THEN '1'
              WHEN contains(course, 'N2') THEN '2' WHEN contains(course, 'N3') THEN '3' ELSE '-1' END AS level
  FROM course_map
),
role_map AS (
  SELECT i.instructor, coalesce(arg_min(r.value, r.priority), 'Rôle inconnu') AS role
  FROM (SELECT DISTINCT instructor FROM typed) i
  LEFT JOIN (SELECT * FROM rule_rows WHERE rule_set = 'role_rules') r
    ON contains(lower(i.instructor), lower(r.pattern))
  GROUP BY i.instructor
),
responses AS (
  SELECT t.family, t.language, t.cohort_id, t.user_id, t.user_name, t.instructor, t.meeting_name, t.meeting_id,
         t.started_at, t.instructor_grade, t.content_grade, t.comment, c.course, c.track, r.role
  FROM typed t JOIN course_track c USING (meeting_name) JOIN role_map r USING (instructor)
),
clean AS (
  SELECT family, language, cohort_id, user_id, user_name,
         list_reduce((SELECT pairs FROM alias_list), lambda acc, a: replace(acc, a.o, a.n), instructor) AS instructor,
         meeting_name, meeting_id, started_at, instructor_grade, content_grade, comment, course, track, role
  FROM responses
  WHERE instructor_grade IS NOT NULL AND content_grade IS NOT NULL
)
