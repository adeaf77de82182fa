-- Days per month covered by a parsed, non-empty file of each feed, between the first and last flow file.
WITH f AS (
  SELECT file_id, company_id, feed, header,
         coalesce(
           list_filter(list_transform(regexp_extract_all(url_decode(file_name), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                      lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
           CAST(arrived_at AS DATE)) AS report_date
  FROM inventory_files WHERE feed IN ('shipped', 'received')
), n AS (
  SELECT file_id, count(*) AS k FROM inventory_lines
  WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND regexp_replace(c, '^\s+|\s+$', '', 'g') <> '')) > 0
  GROUP BY ALL
), cov AS (
  SELECT DISTINCT company_id, feed, report_date FROM f JOIN n USING (file_id) WHERE header IS NOT NULL
), b AS (
  SELECT company_id, date_trunc('month', min(report_date)) AS lo, date_trunc('month', max(report_date)) AS hi
  FROM f GROUP BY ALL
), months AS (
  SELECT company_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b
), c AS (
  SELECT company_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
         count(*) FILTER (WHERE feed = 'shipped') AS s, count(*) FILTER (WHERE feed = 'received') AS r
  FROM cov GROUP BY ALL
)
SELECT company_id, month, CAST(day(last_day(month)) AS INTEGER) AS days,
       CAST(coalesce(s, 0) AS BIGINT) AS shipped_days, CAST(coalesce(r, 0) AS BIGINT) AS received_days,
       coalesce(s, 0) = day(last_day(month)) AND coalesce(r, 0) = day(last_day(month)) AS complete,
       coalesce(s, 0) > 0 OR coalesce(r, 0) > 0 AS available
FROM months LEFT JOIN c USING (company_id, month)
