-- uses: _procedure_states
SELECT * EXCLUDE (step, is_written, pull_id), pull_id AS written_by
FROM _procedure_states
WHERE is_written
QUALIFY step = max(step) OVER (PARTITION BY company_id, external_id)
