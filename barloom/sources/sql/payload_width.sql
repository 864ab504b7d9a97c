-- The number of fields in the first line of each delivery's payloads with a ticker, or else six.
SELECT delivery_id, coalesce(first(len(string_split(line, ',')) ORDER BY member, line_no) FILTER (
           ends_with(member, '.txt') AND contains(member, '_')
           AND NOT regexp_matches(member, '^\.?_|/') AND NOT regexp_full_match(line, '[ \t]*')
       ), 6)::INT AS width
FROM payload_lines GROUP BY delivery_id
