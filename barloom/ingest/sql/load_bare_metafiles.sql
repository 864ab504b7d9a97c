-- The narrowest type that fits all values of each column of each bare CSV.
WITH lines AS (
    SELECT *, first(line) OVER (PARTITION BY asset_type, kind, served_on ORDER BY line_id) AS header
    FROM metafile_lines WHERE member IS NULL AND NOT regexp_full_match(line, '[ \t]*')
), cells AS (
    SELECT *, split_part(header, ',', place) AS column_name,
           if(line = header, NULL, nullif(split_part(line, ',', place), '')) AS cell
    FROM lines, generate_series(1, len(string_split(header, ','))) AS places(place)
)
SELECT asset_type, kind, served_on, place::INT AS position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,2})?'))
                THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d'))
             AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string' END AS data_type,
       count(*) FILTER (line <> header) AS "rows", count(cell) AS filled
FROM cells GROUP BY ALL
