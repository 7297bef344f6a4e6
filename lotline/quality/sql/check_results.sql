-- uses: check_history
SELECT table_name, check_name, passed, detail FROM check_history WHERE isinf(moment)
