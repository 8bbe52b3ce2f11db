SELECT course, language, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3) AS BIGINT) AS commented,
       count(*) FILTER (WHERE len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) > 3) / count(*) AS commented_share,
       avg(len(regexp_extract_all(comment, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+'))) AS mean_words
FROM clean GROUP BY course, language
