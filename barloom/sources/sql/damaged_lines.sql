-- The payload lines that are not well-formed, with the first reason that applies.
WITH lines AS (
    SELECT *, string_split(line, ',') AS f,
           if(contains(member, '_'), split_part(member, '_', 1), NULL) AS ticker
    FROM payload_lines
    WHERE ends_with(member, '.txt') AND NOT regexp_matches(member, '^\.?_|/')
      AND NOT regexp_full_match(line, '[ \t]*')
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                    AND NOT starts_with(f[1], '0000') THEN try_cast(f[1] AS TIMESTAMP) END AS wall
    FROM lines
), widths AS (
    SELECT delivery_id, first(len(f) ORDER BY member, line_no) AS width
    FROM lines WHERE ticker IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT *, CASE
        WHEN ticker IS NULL THEN 'no_ticker'
        WHEN len(f) <> width OR len(f) NOT IN (5, 6, 7) THEN 'field_count'
        WHEN wall IS NULL THEN 'stamp'
        WHEN false IN [regexp_full_match(x, '|-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,2})?') FOR x IN f[2:5]]
          OR false IN [regexp_full_match(x, '|-?[0-9]{1,18}') FOR x IN f[6:7]] THEN 'number'
        END AS reason
    FROM stamped LEFT JOIN widths USING (delivery_id)
)
SELECT delivery_id, member, line_no, reason, line FROM checked WHERE reason IS NOT NULL
