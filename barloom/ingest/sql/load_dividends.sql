-- Per asset type, the newest snapshot whose lines all parse replaces the stored dividends.
WITH records AS (
    SELECT regexp_replace(regexp_replace(member, '\.[^.]*$', ''), '_divs$', '') AS ticker,
           try_cast(split_part(line, ',', 1) AS DATE) AS date,
           try_cast(split_part(line, ',', 2) AS DOUBLE) AS amount, asset_type, served_on,
           regexp_full_match(line, '(\d{4}-\d\d-\d\d)?,(-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,2})?)?')
               AND (date IS NOT NULL OR starts_with(line, ',')) AS sound
    FROM metafile_lines
    WHERE kind = 'dividends' AND NOT regexp_matches(member, '^\.?_|/')
      AND NOT regexp_full_match(line, '[ \t]*')
), loaded AS (
    SELECT asset_type, max(served_on) AS served_on
    FROM (SELECT asset_type, served_on FROM records GROUP BY ALL HAVING bool_and(sound))
    GROUP BY ALL
)
SELECT ticker, date, amount, asset_type FROM records SEMI JOIN loaded USING (asset_type, served_on)
UNION ALL BY NAME
SELECT * FROM dividends ANTI JOIN loaded USING (asset_type)
