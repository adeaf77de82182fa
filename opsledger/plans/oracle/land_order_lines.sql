-- Current order lines: newest load per line_id, SKU trimmed and one trailing '.0' dropped from digit SKUs.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
  FROM order_lines
)
SELECT line_id, company_id, order_name, created_at, cancelled_at,
       CAST(created_at AS DATE) AS order_date,
       regexp_replace(regexp_replace(lineitem_sku, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS sku,
       lineitem_price AS price, lineitem_quantity AS quantity, discount_amount, taxes, shipping
FROM ranked WHERE rn = 1
