-- The holders that differ between the stored listing and the newest sound snapshot.
WITH fields AS (
    SELECT asset_type, served_on, [
        if(starts_with(x, ',"'),
           replace(regexp_extract(x, '^,"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(x, '^,"(?:[^"]|"")*"?', ''),
           x[2:])
        FOR x IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?)?[^,]*')] AS f
    FROM listing_lines
), trimmed AS (
    SELECT *, [regexp_replace(x, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               FOR x IN [f[1], array_to_string(f[2:-3], ','), f[-2], f[-1]]] AS t
    FROM fields
), records AS (
    SELECT regexp_replace(f[1], '-DELISTED$', '') AS ticker, t[2] AS full_name,
           try_cast(t[3] AS DATE) AS start_date, try_cast(t[4] AS DATE) AS end_date,
           ends_with(f[1], '-DELISTED') AS is_delisted, asset_type, served_on,
           coalesce(len(f) >= 4 AND start_date::TEXT = t[3] AND end_date::TEXT = t[4], false) AS sound
    FROM trimmed WHERE array_to_string(f, '') <> '' AND lower(t[1]) <> 'ticker'
), loaded AS (
    SELECT asset_type, max(served_on) AS served_on
    FROM (SELECT asset_type, served_on FROM records GROUP BY ALL HAVING bool_and(sound))
    GROUP BY ALL
), served AS (
    SELECT * EXCLUDE (served_on, sound) FROM records SEMI JOIN loaded USING (asset_type, served_on)
    UNION ALL BY NAME
    SELECT * FROM listings ANTI JOIN loaded USING (asset_type)
), holders AS (
    SELECT asset_type, ticker, start_date,
           max(full_name) FILTER (NOT is_new) AS old_name, max(full_name) FILTER (is_new) AS new_name,
           bool_or(is_delisted AND NOT is_new) AS was_delisted, bool_or(is_delisted AND is_new) AS now_delisted
    FROM (SELECT *, false AS is_new FROM listings UNION ALL BY NAME SELECT *, true AS is_new FROM served)
    GROUP BY ALL
)
SELECT asset_type, ticker, start_date,
       CASE WHEN old_name IS NULL THEN 'added'
            WHEN new_name IS NULL THEN 'removed'
            WHEN now_delisted > was_delisted THEN 'delisted'
            WHEN now_delisted < was_delisted THEN 'relisted'
            WHEN old_name <> new_name THEN 'renamed' END AS change,
       old_name, new_name
FROM holders WHERE change IS NOT NULL
