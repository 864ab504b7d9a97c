-- Companies as chains of similar names, found by comparing every name with every other.
WITH RECURSIVE stocks AS (
    SELECT DISTINCT ticker, full_name, start_date, end_date, is_delisted,
           array_to_string([word FOR word IN regexp_extract_all(
               translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(?:[a-z0-9]|[^\x00-\x7F])+')
               IF word NOT IN ('inc', 'corp', 'ltd', 'holdings', 'group')], ' ') AS name
    FROM listings WHERE asset_type = 'stock'
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substring(' ' || name || ' ', unnest(range(length(name))) + 1, 3) AS gram
          FROM stocks)
), links AS (
    SELECT a.name, b.name AS other FROM trigrams a JOIN trigrams b USING (gram)
    GROUP BY a.name, b.name, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
), reached AS (
    FROM links UNION SELECT r.name, l.other FROM reached r JOIN links l ON l.name = r.other
), linked AS (
    SELECT * EXCLUDE (name, least), md5(coalesce(least, to_json(
               {ticker: ticker, full_name: full_name, start_date: start_date, end_date: end_date,
                is_delisted: is_delisted})::VARCHAR)) AS company_id
    FROM stocks LEFT JOIN (SELECT name, min(other) AS least FROM reached GROUP BY ALL) USING (name)
)
SELECT *,
       first_value(ticker) OVER (PARTITION BY company_id ORDER BY start_date, ticker) AS first_ticker,
       first_value(ticker) OVER (PARTITION BY company_id ORDER BY end_date DESC, ticker) AS latest_ticker,
       count(DISTINCT ticker) OVER (PARTITION BY company_id) AS symbols
FROM linked
