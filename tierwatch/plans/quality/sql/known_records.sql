-- The records that name a material and a known supplier, with that supplier's details.
SELECT * FROM supply_chain_records JOIN supplier_master USING (supplier_id)
WHERE material IS NOT NULL
