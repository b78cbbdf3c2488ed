WITH r AS (
    SELECT 'purchase' AS register, 'GTQ' AS currency, company_id, partner_id, date_trunc('month', date)::DATE AS month,
           goods_base, goods_vat AS goods_tax, service_base, service_vat AS service_tax, small_goods_base, small_service_base
    FROM {purchase_register}
    UNION ALL
    SELECT 'sales', currency, company_id, partner_id, date_trunc('month', date)::DATE, goods_base, goods_tax, service_base, service_tax, 0, 0
    FROM {sales_register}
)
SELECT register, currency, GROUPING(company_id) = 0 AS by_company, GROUPING(partner_id) = 0 AS by_partner, GROUPING(month) = 0 AS by_month,
       company_id, partner_id, month, CAST(SUM(goods_base) AS DECIMAL(28,2)) AS goods_base, CAST(SUM(goods_tax) AS DECIMAL(28,2)) AS goods_tax,
       CAST(SUM(service_base) AS DECIMAL(28,2)) AS service_base, CAST(SUM(service_tax) AS DECIMAL(28,2)) AS service_tax,
       CAST(SUM(small_goods_base) AS DECIMAL(28,2)) AS small_goods_base, CAST(SUM(small_service_base) AS DECIMAL(28,2)) AS small_service_base
FROM r GROUP BY register, currency, CUBE (company_id, partner_id, month)
