(SELECT 'name' AS match, partner_id, name, vat FROM partners
 WHERE lower(name) LIKE '%ma%' ORDER BY partner_id LIMIT 100)
UNION ALL
(SELECT 'vat', partner_id, name, vat FROM partners
 WHERE lower(vat) LIKE '%ma%' ORDER BY partner_id LIMIT 100)
