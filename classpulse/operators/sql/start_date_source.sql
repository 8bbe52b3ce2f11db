SELECT family, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE meeting_start_date IS NULL) AS BIGINT) AS missing,
       count(*) FILTER (WHERE meeting_start_date IS NULL) / count(*) AS missing_share,
       CASE WHEN count(*) FILTER (WHERE meeting_start_date IS NULL) / count(*) > 0.9 THEN 'survey_answer_date'
            ELSE 'meeting_start_date' END AS source,
       CAST(CASE WHEN count(*) FILTER (WHERE meeting_start_date IS NULL) / count(*) > 0.9
            THEN count(*) FILTER (WHERE survey_answer_date IS NOT NULL AND NOT regexp_full_match(survey_answer_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}'))
            ELSE count(*) FILTER (WHERE meeting_start_date IS NOT NULL AND NOT regexp_full_match(meeting_start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')) END AS BIGINT) AS unparsed
FROM lines GROUP BY family
