SELECT id, supplier_id, material, lead_time_days,
       quantile_cont(lead_time_days::DOUBLE, 0.25) OVER same_material AS q1,
       quantile_cont(lead_time_days::DOUBLE, 0.75) OVER same_material AS q3
FROM (SELECT DISTINCT * FROM supply_chain_records)
WHERE material IS NOT NULL AND lead_time_days IS NOT NULL
WINDOW same_material AS (PARTITION BY material)
QUALIFY count(*) OVER same_material >= 8
    AND (lead_time_days < q1 - 1.5 * (q3 - q1) OR lead_time_days > q3 + 1.5 * (q3 - q1))
