pairs AS (
  SELECT DISTINCT
         regexp_replace(role, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS role,
         regexp_replace(instructor, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS name
  FROM clean
),
kept AS (
  SELECT role, name, name IN (SELECT instructor FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS active
  FROM pairs WHERE role <> '' AND name <> ''
)
SELECT role, name, active, CAST(count(*) OVER (PARTITION BY role) AS BIGINT) AS role_count,
       CAST(row_number() OVER (ORDER BY lower(role), lower(name), name, role) AS BIGINT) AS position
FROM kept
