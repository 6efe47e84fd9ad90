FROM {column_profile(npi_registry)}
UNION ALL FROM {column_profile(enrollments)}
UNION ALL FROM {column_profile(reassignments)}
UNION ALL FROM {column_profile(facilities)}
