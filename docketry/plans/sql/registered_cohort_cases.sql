-- uses: scope_checks
SELECT * EXCLUDE (last_entry_date, passed) FROM scope_checks WHERE list_bool_and(passed)
