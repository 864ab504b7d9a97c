-- A skipped stamp does not convert back to itself; a repeated one also shows an hour earlier.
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
), landed AS (
    SELECT *, timezone('America/New_York', wall) AS ts
    FROM stamped WHERE ticker IS NOT NULL AND wall IS NOT NULL AND asset_type <> 'crypto'
)
SELECT delivery_id, member, line_no, ticker, f[1] AS stamp,
       CASE WHEN timezone('America/New_York', ts) <> wall THEN 'skipped'
            WHEN timezone('America/New_York', to_timestamp(epoch(ts) - 3600)) = wall THEN 'repeated'
       END AS kind,
       ts, count(*) OVER (PARTITION BY delivery_id, ticker, ts) AS lines_at_instant
FROM landed
QUALIFY kind IS NOT NULL
