WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')),
               '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[1:k] FOR k IN range(len(words) + 1)]) AS words FROM starts)
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, whole.f AS n,
           (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN counts whole ON whole.lang = c.lang AND len(whole.words) = 0
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    SELECT 1 FROM scored longer
    WHERE longer.lang = s.lang AND longer.a >= s.a AND longer.phrase <> s.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' '))
QUALIFY rank <= 2000
