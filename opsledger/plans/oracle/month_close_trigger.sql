-- Per company and month after the first report's month: earliest report on days 1 to 7.
WITH f AS (
  SELECT company_id,
         coalesce(
           list_filter(list_transform(regexp_extract_all(url_decode(file_name), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                      lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
           CAST(arrived_at AS DATE)) AS report_date
  FROM inventory_files
  WHERE feed = 'status' AND lower(subject) LIKE '%items status%' AND header IS NOT NULL
    AND lower(file_name) LIKE '%.csv'
), m AS (
  SELECT company_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
         min(CASE WHEN day(report_date) <= 7 THEN report_date END) AS trigger_date
  FROM f GROUP BY ALL
), first AS (SELECT company_id, CAST(date_trunc('month', min(report_date)) AS DATE) AS fm FROM f GROUP BY ALL)
SELECT m.company_id, month, CAST(month - INTERVAL 1 MONTH AS DATE) AS closes_month, trigger_date,
       trigger_date IS NOT NULL AS fires
FROM m JOIN first USING (company_id) WHERE month > fm
