WITH p AS (
    SELECT company_id, SUM(goods_base) AS goods_base, SUM(goods_vat) AS goods_vat, SUM(service_base) AS service_base, SUM(service_vat) AS service_vat,
           SUM(small_goods_base) AS small_goods_base, SUM(small_service_base) AS small_service_base
    FROM {purchase_register} GROUP BY company_id
),
s AS (
    SELECT company_id, currency, SUM(goods_base) AS goods_base, SUM(goods_tax) AS goods_tax, SUM(service_base) AS service_base, SUM(service_tax) AS service_tax
    FROM {sales_register} GROUP BY company_id, currency
)
SELECT 'purchase' AS register, company_id, 'GTQ' AS currency, measure, CAST(amount AS DECIMAL(38,2)) AS amount
FROM (UNPIVOT p ON goods_base, goods_vat, service_base, service_vat, small_goods_base, small_service_base INTO NAME measure VALUE amount)
UNION ALL
SELECT 'sales', company_id, currency, measure, CAST(amount AS DECIMAL(38,2))
FROM (UNPIVOT s ON goods_base, goods_tax, service_base, service_tax INTO NAME measure VALUE amount)
