WITH e AS (
    SELECT partner_id, vat FROM partners
    WHERE parent_id IS NULL AND (country IS NULL OR country = 'GT')
      AND vat IS NOT NULL AND vat <> '' AND vat NOT IN ('CF', 'C/F')
)
SELECT partner_id, vat, COUNT(*) OVER (PARTITION BY vat) AS shared_count
FROM e QUALIFY COUNT(*) OVER (PARTITION BY vat) >= 2
