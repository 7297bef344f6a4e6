-- uses: current_study_entries
SELECT * EXCLUDE (locations) FROM current_study_entries
