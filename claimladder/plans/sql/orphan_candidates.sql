-- uses: check_relationship
WITH ids AS (
    SELECT *, translate(regexp_replace(id, '^ +| +\z', '', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (
        SELECT DISTINCT column_name, missing_key AS id, false AS is_parent FROM check_relationship
        UNION SELECT 'policy_number', policy_number, true FROM raw_policy
        UNION SELECT 'claim_id', claim_id, true FROM raw_claims
    )
), near AS (
    -- DuckDB's distance counts bytes, so it only narrows the pairs down before each place is tried.
    SELECT o.column_name, o.id AS missing_key, p.id AS parent_key, o.plain AS a, p.plain AS b
    FROM ids o JOIN ids p ON o.column_name = p.column_name AND p.is_parent AND NOT o.is_parent
    WHERE levenshtein(o.plain, p.plain) <= if(strlen(o.plain || p.plain) = length(o.plain || p.plain), 1, 4)
), pairs AS (
    SELECT DISTINCT column_name, missing_key, parent_key, (a <> b)::INT AS distance
    FROM (SELECT *, unnest(range(length(a) + 1)) AS place FROM near)
    WHERE a[:place] = b[:place]
      AND (a[place + 2:] IN (b[place + 1:], b[place + 2:]) OR a[place + 1:] = b[place + 2:])
)
SELECT source_name, missing_key, n_rows, parent_key, distance,
       count(distance) OVER (PARTITION BY source_name, missing_key ORDER BY distance) = 1 AS is_sole_nearest
FROM check_relationship
LEFT JOIN pairs USING (column_name, missing_key)
