SELECT * EXCLUDE (supplier_name, country, region) FROM ({records_in_full})
