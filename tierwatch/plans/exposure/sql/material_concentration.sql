WITH shares AS (
    SELECT material, country, supplier_id, sum(annual_spend_usd) AS spend,
           sum(spend) OVER (PARTITION BY material) AS total,
           100 * spend::DOUBLE / total::DOUBLE AS share
    FROM ({known_records})
    WHERE annual_spend_usd > 0
    GROUP BY material, country, supplier_id
), countries AS (
    SELECT material, count(*) AS country_count, sum(share * share) AS country_hhi
    FROM (SELECT material, country, sum(share) AS share FROM shares GROUP BY ALL)
    GROUP BY material
)
SELECT material, total::DOUBLE AS total_spend_usd, count(*) AS supplier_count, country_count,
       sum(share * share) AS supplier_hhi, country_hhi,
       first(supplier_id ORDER BY spend DESC, supplier_id) AS top_supplier_id,
       max(share) AS top_supplier_pct
FROM shares JOIN countries USING (material)
GROUP BY ALL
