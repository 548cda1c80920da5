-- uses: _slots
SELECT name, trim(regexp_replace(lower(strip_accents(name)), '[\s\pZ\v\x85]+', ' ', 'g')) AS name_key
FROM (
    SELECT slot_name AS name FROM _slots
    UNION SELECT patient_name FROM hospital_procedures
    UNION SELECT technician_name FROM technicians
)
