-- Category rows per sheet: first row whose trimmed column A equals the label in any case.
WITH g AS (
  SELECT sheet_id, company_id, read_at, row_no,
         list_concat(cells, list_transform(range(greatest(0, 12 - len(cells))), lambda x: '')) AS c
  FROM office_cells
), num AS (
  SELECT *, lower(trim(c[1])) AS key,
         CASE WHEN try_cast(regexp_replace(c[2], '[^0-9.\-]', '', 'g') AS DOUBLE) IS NULL THEN 0
              ELSE CAST(round_even(try_cast(regexp_replace(c[2], '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS BIGINT) END AS b,
         CASE WHEN try_cast(regexp_replace(c[3], '[^0-9.\-]', '', 'g') AS DOUBLE) IS NULL THEN 0
              ELSE CAST(round_even(try_cast(regexp_replace(c[3], '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS BIGINT) END AS cc,
         CASE WHEN try_cast(regexp_replace(c[4], '[^0-9.\-]', '', 'g') AS DOUBLE) IS NULL THEN 0
              ELSE CAST(round_even(try_cast(regexp_replace(c[4], '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS BIGINT) END AS d
  FROM g
), first_hit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, key ORDER BY row_no) AS rn FROM num) WHERE rn = 1
), sheets AS (SELECT DISTINCT sheet_id, company_id, read_at FROM office_cells),
labels AS (SELECT * FROM (VALUES ('New Units'), ('Warranty'), ('Open Box'), ('Total')) t(category))
SELECT s.company_id, s.sheet_id, s.read_at, l.category,
       coalesce(h.b, 0) AS total, coalesce(h.cc, 0) AS standard, coalesce(h.d, 0) AS segment,
       coalesce(h.b, 0) = coalesce(h.cc, 0) + coalesce(h.d, 0) AS reconciles
FROM sheets s CROSS JOIN labels l
LEFT JOIN first_hit h ON h.sheet_id = s.sheet_id AND h.key = lower(l.category)
