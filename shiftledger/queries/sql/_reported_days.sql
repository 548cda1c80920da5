-- uses: parse_timecards
SELECT * FROM parse_timecards JOIN timecard_reports USING (report_id)
