-- Each snapshot's sound and damaged lines, and whether it is the newest usable one.
WITH checked AS (
    SELECT *, NOT regexp_matches(member, '^\.?_|/') AND NOT regexp_full_match(line, '[ \t]*') AS used,
           regexp_full_match(line, '(\d{4}-\d\d-\d\d)?,[^,]*')
               AND (starts_with(line, ',') OR try_cast(line[:10] AS DATE) IS NOT NULL)
               AND (kind = 'contin_audit' OR regexp_full_match(
                   split_part(line, ',', 2), '|-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,2})?'
               )) AS sound
    FROM metafile_lines
    WHERE kind IN ('splits', 'dividends') OR (kind = 'contin_audit' AND asset_type = 'futures')
), snapshots AS (
    SELECT kind, asset_type, served_on, count(*) FILTER (used AND sound) AS records,
           count(*) FILTER (used AND NOT sound) AS damaged_lines,
           arg_min(line, line_id) FILTER (used AND NOT sound) AS first_damaged_line
    FROM checked GROUP BY ALL
)
SELECT kind, asset_type, served_on,
       CASE WHEN damaged_lines > 0 THEN 'damaged'
            WHEN records = 0 THEN 'empty'
            WHEN EXISTS (
                FROM snapshots n WHERE n.kind = s.kind AND n.asset_type = s.asset_type
                AND n.served_on > s.served_on AND n.records > 0 AND n.damaged_lines = 0
            ) THEN 'superseded'
            ELSE 'loaded' END AS status,
       records, damaged_lines, first_damaged_line
FROM snapshots s
