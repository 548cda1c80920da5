-- uses: _keyed_technicians
SELECT company_id, external_id, name_key, slot_no::INT AS slot_no, slot_name, technician_id
FROM _slots JOIN _name_keys ON name = slot_name LEFT JOIN _keyed_technicians USING (company_id, name_key)
WHERE name_key != ''
QUALIFY row_number() OVER (
    PARTITION BY company_id, external_id, name_key ORDER BY slot_no, technician_name != slot_name, technician_id
) = 1
