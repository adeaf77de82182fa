-- Pairs of SKUs in one order of a company, with the orders that hold both and each, and the lift over chance.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines
), o AS (
  SELECT DISTINCT company_id, order_name,
         regexp_replace(regexp_replace(lineitem_sku, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS sku
  FROM ranked WHERE rn = 1 AND cancelled_at IS NULL AND lineitem_quantity > 0 AND trim(lineitem_sku) <> ''
), n AS (
  SELECT company_id, count(DISTINCT order_name) AS n_orders FROM o GROUP BY ALL
), e AS (
  SELECT company_id, sku, count(*) AS k FROM o GROUP BY ALL
), p AS (
  SELECT a.company_id, a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both
  FROM o a JOIN o b ON a.company_id = b.company_id AND a.order_name = b.order_name AND a.sku < b.sku GROUP BY ALL
)
SELECT p.company_id, sku_a, sku_b, orders_both, x.k AS orders_a, y.k AS orders_b,
       orders_both * n_orders / CAST(x.k * y.k AS DOUBLE) AS lift
FROM p JOIN e x ON x.company_id = p.company_id AND x.sku = sku_a JOIN e y ON y.company_id = p.company_id AND y.sku = sku_b
JOIN n ON n.company_id = p.company_id
