CASE WHEN upper(trim(coalesce($1, ''), ' ')) IN ('', '<UNAVAIL>', 'UNAVAIL', 'NA', 'N/A')
     THEN 'suppressed_unavail' ELSE 'present_unexpected' END
