-- uses: global_index_build, missing_tokens
SELECT CASE WHEN NOT list_contains(tokens, COLUMNS(i.*)::VARCHAR) THEN COLUMNS(i.*) END
FROM global_index_build i, missing_tokens
