SELECT rule_set, CAST(priority AS BIGINT) AS priority, pattern, CAST(0 AS BIGINT) AS item, value
FROM rule_rows
UNION ALL
SELECT k.rule_set, CAST(k.priority AS BIGINT), k.pattern, CAST(e.i - 1 AS BIGINT), e.v
FROM rule_keys k,
     LATERAL (SELECT unnest(CAST(json_extract(k.content, '$."' || k.pattern || '"') AS VARCHAR[])) AS v,
                     unnest(range(1, 1 + CAST(json_array_length(json_extract(k.content, '$."' || k.pattern || '"')) AS BIGINT))) AS i) e
WHERE k.rule_set = 'departments'
