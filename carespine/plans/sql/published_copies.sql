WITH master AS {master}, dim_npi AS {dim_npi}, bridge_npi_taxonomy AS {bridge_npi_taxonomy},
     rel_reassignment AS {rel_reassignment}, dim_ccn AS {dim_ccn},
     bridge_ccn_npi AS {bridge_ccn_npi}, coverage_report AS {coverage_report}
SELECT table_name, unnest(['csv', 'parquet']) AS file_format, * EXCLUDE (table_name)
FROM (
    FROM {column_figures(master)}
    UNION ALL FROM {column_figures(dim_npi)}
    UNION ALL FROM {column_figures(bridge_npi_taxonomy)}
    UNION ALL FROM {column_figures(rel_reassignment)}
    UNION ALL FROM {column_figures(dim_ccn)}
    UNION ALL FROM {column_figures(bridge_ccn_npi)}
    UNION ALL FROM {column_figures(coverage_report)}
)
