SELECT * FROM supply_chain_records JOIN supplier_master USING (supplier_id)
