-- Weekly spend on a dense week spine per company, from card and bank items (latest-fetched copy per id).
WITH card AS (
  SELECT company_id, fetched_at, page_id, u.pos, u.item FROM card_pages,
         LATERAL (SELECT unnest(items) AS item, generate_subscripts(items, 1) AS pos) u
), card_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, coalesce(item.id, 'p' || page_id || ':' || pos)
                                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn FROM card)
  WHERE rn = 1
), card_t AS (
  SELECT company_id,
         CAST(try_strptime(CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN d END, '%Y-%m-%d') AS DATE) AS txn_date,
         CAST(item.amount.amount AS DECIMAL(20,0)) / 100 AS amount
  FROM (SELECT *, CASE WHEN item.posted_at_date IS NULL OR item.posted_at_date = '' THEN item.initiated_at_date
                       ELSE item.posted_at_date END AS d FROM card_latest)
), bank AS (
  SELECT company_id, fetched_at, page_id, u.pos, u.item FROM bank_pages,
         LATERAL (SELECT unnest(transactions) AS item, generate_subscripts(transactions, 1) AS pos) u
), bank_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, coalesce(item.id, 'p' || page_id || ':' || pos)
                                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn FROM bank)
  WHERE rn = 1
), bank_t AS (
  SELECT company_id,
         coalesce(
           CAST(try_strptime(CASE WHEN regexp_matches(split_part(item.postedAt, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  THEN split_part(item.postedAt, 'T', 1) END, '%Y-%m-%d') AS DATE),
           CAST(try_strptime(CASE WHEN regexp_matches(split_part(item.createdAt, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  THEN split_part(item.createdAt, 'T', 1) END, '%Y-%m-%d') AS DATE)) AS txn_date,
         CAST(abs(item.amount) AS DECIMAL(18,2)) AS amount, item.amount AS raw
  FROM bank_latest
), t AS (
  SELECT company_id, txn_date, CAST(amount AS DECIMAL(18,2)) AS amount FROM card_t
  WHERE amount > 0 AND txn_date IS NOT NULL
  UNION ALL
  SELECT company_id, txn_date, amount FROM bank_t WHERE raw < 0 AND txn_date IS NOT NULL
), w AS (
  SELECT company_id, CAST(date_trunc('week', txn_date) AS DATE) AS week, sum(amount) AS total, count(*) AS n,
         max(amount) AS largest
  FROM t GROUP BY ALL
), bounds AS (SELECT company_id, min(week) AS lo, max(week) AS hi FROM w GROUP BY company_id
), spine AS (
  SELECT company_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM bounds
), d AS (
  SELECT s.company_id, s.week, coalesce(w.total, 0) AS total_spend, coalesce(w.n, 0) AS txn_count, w.largest
  FROM spine s LEFT JOIN w USING (company_id, week)
), p AS (
  SELECT *, coalesce(lag(total_spend) OVER (PARTITION BY company_id ORDER BY week), 0) AS prev FROM d
)
SELECT company_id, week, CAST(total_spend AS DECIMAL(38,2)) AS total_spend, CAST(txn_count AS BIGINT) AS txn_count,
       CAST(largest AS DECIMAL(18,2)) AS largest, CAST(prev AS DECIMAL(38,2)) AS prev_week_spend,
       CAST(total_spend - prev AS DECIMAL(38,2)) AS change,
       CASE WHEN prev > 0 THEN CAST(total_spend - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS pct_change
FROM p
