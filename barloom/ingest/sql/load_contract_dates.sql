-- The newest snapshot whose lines all parse replaces the stored contract dates.
WITH records AS (
    SELECT regexp_replace(member, '\.[^.]*$', '') AS root,
           try_cast(split_part(line, ',', 1) AS DATE) AS date,
           nullif(split_part(line, ',', 2), '') AS contract, asset_type, served_on,
           regexp_full_match(line, '(\d{4}-\d\d-\d\d)?,[^,]*')
               AND (date IS NOT NULL OR starts_with(line, ',')) AS sound
    FROM metafile_lines
    WHERE kind = 'contin_audit' AND asset_type = 'futures' AND NOT regexp_matches(member, '^\.?_|/')
      AND NOT regexp_full_match(line, '[ \t]*')
), loaded AS (
    SELECT asset_type, max(served_on) AS served_on
    FROM (SELECT asset_type, served_on FROM records GROUP BY ALL HAVING bool_and(sound))
    GROUP BY ALL
)
SELECT root, date, contract FROM records SEMI JOIN loaded USING (asset_type, served_on)
UNION ALL BY NAME
SELECT * FROM contract_dates WHERE NOT EXISTS (FROM loaded)
