-- Close snapshot per month-end: earliest report in [E+1, E+11], else the latest before E+1 (stale).
WITH f AS (
  SELECT DISTINCT company_id,
         coalesce(
           list_filter(list_transform(regexp_extract_all(url_decode(file_name), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                      lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
           CAST(arrived_at AS DATE)) AS report_date
  FROM inventory_files
  WHERE feed = 'status' AND lower(subject) LIKE '%items status%' AND header IS NOT NULL
    AND lower(file_name) LIKE '%.csv'
), b AS (
  SELECT company_id, date_trunc('month', min(report_date)) AS lo, date_trunc('month', max(report_date)) AS hi
  FROM f GROUP BY ALL
), ends AS (
  SELECT company_id, CAST(last_day(m) AS DATE) AS month_end, CAST(last_day(m) + INTERVAL 1 DAY AS DATE) AS t
  FROM b, LATERAL (SELECT unnest(generate_series(lo, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m)
), nxt AS (
  SELECT e.company_id, e.month_end, min(f.report_date) AS d FROM ends e JOIN f
    ON f.company_id = e.company_id AND f.report_date BETWEEN e.t AND e.t + 10 GROUP BY ALL
), prv AS (
  SELECT e.company_id, e.month_end, max(f.report_date) AS d FROM ends e JOIN f
    ON f.company_id = e.company_id AND f.report_date < e.t GROUP BY ALL
)
SELECT e.company_id, e.month_end, coalesce(n.d, p.d) AS snapshot_date,
       CASE WHEN n.d IS NOT NULL THEN false WHEN p.d IS NOT NULL THEN true END AS stale,
       CAST(CASE WHEN n.d IS NOT NULL THEN 0 WHEN p.d IS NOT NULL THEN e.t - p.d END AS INTEGER) AS stale_days
FROM ends e LEFT JOIN nxt n USING (company_id, month_end) LEFT JOIN prv p USING (company_id, month_end)
