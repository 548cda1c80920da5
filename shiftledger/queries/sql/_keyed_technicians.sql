-- uses: _name_keys
SELECT technicians.*, name_key FROM technicians JOIN _name_keys ON name = technician_name
