-- Repair issues from columns F and G; header words and non-positive counts skipped; last row wins.
WITH g AS (
  SELECT sheet_id, company_id, row_no,
         list_concat(cells, list_transform(range(greatest(0, 12 - len(cells))), lambda x: '')) AS c
  FROM office_cells
), r AS (
  SELECT sheet_id, company_id, row_no, trim(c[6]) AS issue,
         CASE WHEN try_cast(regexp_replace(c[7], '[^0-9.\-]', '', 'g') AS DOUBLE) IS NULL THEN 0
              ELSE CAST(round_even(try_cast(regexp_replace(c[7], '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS BIGINT) END AS count
  FROM g
), kept AS (
  SELECT * FROM r WHERE issue <> '' AND lower(issue) NOT IN ('warranty', 'all', 'total', 'standard', 'kids') AND count > 0
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, issue ORDER BY row_no DESC) AS rn FROM kept) WHERE rn = 1
)
SELECT company_id, sheet_id, CAST(row_number() OVER (PARTITION BY sheet_id ORDER BY count DESC, issue) AS INTEGER) AS rank,
       issue, count
FROM last
