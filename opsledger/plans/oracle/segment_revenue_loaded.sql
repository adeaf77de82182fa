-- Weekly segment revenue plus the whole tax and shipping of every order holding segment units.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) r
  WHERE rn = 1
), clean AS (
  SELECT company_id, order_name, CAST(created_at AS DATE) AS order_date,
         regexp_replace(regexp_replace(lineitem_sku, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS sku,
         lineitem_price * lineitem_quantity AS value, lineitem_quantity AS quantity, taxes, shipping
  FROM lines
), orders AS (
  SELECT c.company_id, c.order_name, CAST(date_trunc('week', min(c.order_date)) AS DATE) AS week,
         sum(CASE WHEN coalesce(list_contains(p.sku_groups, 'segment'), false) THEN value ELSE 0 END) AS segment_value,
         sum(CASE WHEN coalesce(list_contains(p.sku_groups, 'segment'), false) THEN quantity ELSE 0 END) AS segment_units,
         max(taxes) AS taxes, max(shipping) AS shipping
  FROM clean c LEFT JOIN product_catalog p ON c.sku = p.sku
  GROUP BY c.company_id, c.order_name
)
SELECT company_id, week,
       CAST(sum(segment_value) + sum(CASE WHEN segment_units > 0 THEN coalesce(taxes, 0) + coalesce(shipping, 0) ELSE 0 END)
            AS DECIMAL(38,2)) AS segment_revenue_loaded,
       CAST(sum(CASE WHEN segment_units > 0 THEN 1 ELSE 0 END) AS BIGINT) AS segment_orders
FROM orders GROUP BY company_id, week
