-- uses: _synced_procedures
SELECT * EXCLUDE (written_by) FROM _synced_procedures
