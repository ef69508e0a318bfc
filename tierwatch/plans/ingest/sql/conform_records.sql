SELECT * FROM supply_chain_records
