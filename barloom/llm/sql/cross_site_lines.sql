WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines
), widespread AS (
    SELECT bare FROM trimmed WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(w.bare) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (w.bare IS NULL), '') AS text
    FROM trimmed t LEFT JOIN widespread w ON t.bare = w.bare
    GROUP BY doc_id
)
SELECT doc_id, source, c.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned c USING (doc_id)
