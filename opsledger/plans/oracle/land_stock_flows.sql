-- Flow lines of the accepted file per company, feed and day: earliest arrival that parsed,
-- carries 'Item #' and the feed's quantity column, and has a non-blank line.
WITH f AS (
  SELECT file_id, company_id, feed, arrived_at, header,
         coalesce(
           list_filter(list_transform(regexp_extract_all(url_decode(file_name), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                      lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
           CAST(arrived_at AS DATE)) AS report_date,
         CASE feed WHEN 'shipped' THEN 'Shipped QTY' ELSE 'Q Received' END AS qty_header
  FROM inventory_files WHERE feed IN ('shipped', 'received')
), n AS (
  SELECT file_id, count(*) AS k FROM inventory_lines
  WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND regexp_replace(c, '^\s+|\s+$', '', 'g') <> '')) > 0
  GROUP BY ALL
), usable AS (
  SELECT f.* FROM f JOIN n USING (file_id)
  WHERE header IS NOT NULL AND list_contains(header, 'Item #') AND list_contains(header, qty_header)
), acc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, feed, report_date
                                               ORDER BY arrived_at, file_id) AS rn FROM usable) WHERE rn = 1
), r AS (
  SELECT a.company_id, a.feed, a.report_date, a.file_id, l.row_no,
         regexp_replace(regexp_replace(l.cells[list_position(a.header, 'Item #')], '^\s+|\s+$', '', 'g'),
                        '^([0-9]+)\.0$', '\1') AS sku,
         regexp_replace(l.cells[list_position(a.header, a.qty_header)], '[,\s]', '', 'g') AS q
  FROM inventory_lines l JOIN acc a USING (file_id)
)
SELECT company_id, feed, report_date, file_id, row_no, sku,
       coalesce(try_cast(CASE WHEN regexp_matches(q, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN q END
                         AS DOUBLE), 0) AS qty
FROM r WHERE sku IS NOT NULL AND sku <> ''
