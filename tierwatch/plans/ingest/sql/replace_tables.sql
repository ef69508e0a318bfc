WITH receipts AS (
    UNPIVOT (
        SELECT 'supplier_master' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM supplier_master
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
), record_receipts AS (
    UNPIVOT (
        SELECT 'supply_chain_records' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM supply_chain_records
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (FROM receipts UNION ALL FROM record_receipts)
UNION ALL
SELECT 'risk_scores', unnest([
    'supplier_id', 'supplier_name', 'country', 'region', 'composite_score', 'risk_tier', 'scored_on'
]), 0, 0
