-- Difference of every source from its language's other sources, and its leading terms.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), words AS (
  SELECT doc, lang, source, translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs
), terms AS (
  SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (
  SELECT lang, sum(total) + 2 * count(*) AS lang_size FROM terms GROUP BY lang
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL
), grid AS (
  SELECT lang, source, term, total, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) JOIN terms USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (total + 2)) // lang_size AS q,
         1 + (1000000000::HUGEINT * (n + 2)) // (sum(n + 2) OVER (PARTITION BY lang, source)) AS p
  FROM grid JOIN langs USING (lang)
), pairs AS (
  SELECT lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
), every_pair AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
), found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM every_pair
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
