-- The 2,000 strongest phrases of two or three words in each language, counted
-- from all texts. Reads documents (text, lang).
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
),
split AS MATERIALIZED (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
),
one AS MATERIALIZED (
  SELECT lang, w1, count(*) AS f FROM (SELECT lang, unnest(words) AS w1 FROM split) GROUP BY ALL
),
two AS MATERIALIZED (
  SELECT lang, w1, w2, count(*) AS f
  FROM (SELECT lang, unnest(words[:-2]) AS w1, unnest(words[2:]) AS w2 FROM split WHERE len(words) > 1)
  GROUP BY ALL HAVING count(*) >= 10
),
three AS MATERIALIZED (
  SELECT lang, w1, w2, w3, count(*) AS f
  FROM (SELECT lang, unnest(words[:-3]) AS w1, unnest(words[2:-2]) AS w2, unnest(words[3:]) AS w3
        FROM split WHERE len(words) > 2)
  GROUP BY ALL HAVING count(*) >= 10
),
cuts AS (
  SELECT t.lang, t.w1 || ' ' || t.w2 AS phrase, 1 AS k, t.f AS a, l.f AS l, r.f AS r
  FROM two t
  JOIN one l ON l.lang = t.lang AND l.w1 = t.w1
  JOIN one r ON r.lang = t.lang AND r.w1 = t.w2
  WHERE NOT EXISTS (SELECT 1 FROM three b WHERE b.lang = t.lang AND b.w1 = t.w1 AND b.w2 = t.w2 AND 100 * b.f >= 50 * t.f)
    AND NOT EXISTS (SELECT 1 FROM three b WHERE b.lang = t.lang AND b.w2 = t.w1 AND b.w3 = t.w2 AND 100 * b.f >= 50 * t.f)
  UNION ALL
  SELECT t.lang, t.w1 || ' ' || t.w2 || ' ' || t.w3, 1, t.f, l.f, r.f
  FROM three t
  JOIN one l ON l.lang = t.lang AND l.w1 = t.w1
  JOIN two r ON r.lang = t.lang AND r.w1 = t.w2 AND r.w2 = t.w3
  UNION ALL
  SELECT t.lang, t.w1 || ' ' || t.w2 || ' ' || t.w3, 2, t.f, l.f, r.f
  FROM three t
  JOIN two l ON l.lang = t.lang AND l.w1 = t.w1 AND l.w2 = t.w2
  JOIN one r ON r.lang = t.lang AND r.w1 = t.w3
),
scored AS (
  SELECT *, CAST(1000000::HUGEINT * a * a // (l::HUGEINT * r) AS BIGINT) AS score FROM cuts
  QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY 1000000::HUGEINT * a * a // (l::HUGEINT * r), k) = 1
),
totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM one GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
