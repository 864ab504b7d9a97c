-- The members of each snapshot that are neither nested, sidecars nor notes.
SELECT asset_type, kind, served_on, member, count(*) AS lines
FROM metafile_lines WHERE NOT regexp_matches(member, '^\.?_|/') GROUP BY ALL
