-- uses: _judged_days
SELECT report_id, row_no, nome, departamento, date_text, reject_reason FROM _judged_days WHERE reject_reason IS NOT NULL
