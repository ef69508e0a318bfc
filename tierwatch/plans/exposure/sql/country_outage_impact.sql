WITH supply AS ({known_records}),
marked AS (
    SELECT *, NOT EXISTS (
               SELECT 1 FROM (SELECT DISTINCT material, country FROM supply) AS other
               WHERE other.material = own.material AND other.country IS DISTINCT FROM own.country
           ) AS lost
    FROM supply AS own
)
SELECT country, count(DISTINCT material) AS materials_supplied,
       coalesce(sum(annual_spend_usd), 0)::DOUBLE AS exposed_spend_usd,
       count(DISTINCT material) FILTER (lost) AS materials_lost,
       coalesce(sum(annual_spend_usd) FILTER (lost), 0)::DOUBLE AS lost_spend_usd
FROM marked
WHERE country IS NOT NULL
GROUP BY country
