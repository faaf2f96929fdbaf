-- uses: profile_columns
SELECT table_name, column_name, null_count, null_pct,
       if(regexp_matches(lower(column_name), 'id|timestamp|date'), 'investigate', 'impute') AS suggested_decision,
       row_number() OVER (ORDER BY table_name, null_count DESC, column_name)::INTEGER AS "position"
FROM profile_columns WHERE null_count > 0
