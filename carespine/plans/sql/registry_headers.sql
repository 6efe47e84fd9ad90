-- The registry's published headers.
SELECT * FROM (VALUES
    ('npi', 'NPI'),
    ('entity_type', 'Entity Type Code'),
    ('replacement_npi', 'Replacement NPI'),
    ('ein', 'Employer Identification Number (EIN)'),
    ('org_name', 'Provider Organization Name (Legal Business Name)'),
    ('last_name', 'Provider Last Name (Legal Name)'),
    ('first_name', 'Provider First Name'),
    ('addr1', 'Provider First Line Business Practice Location Address'),
    ('city', 'Provider Business Practice Location Address City Name'),
    ('state', 'Provider Business Practice Location Address State Name'),
    ('zip', 'Provider Business Practice Location Address Postal Code'),
    ('is_sole_prop', 'Is Sole Proprietor'),
    ('is_subpart', 'Is Organization Subpart'),
    ('parent_lbn', 'Parent Organization LBN')
) AS headers(column_name, header)
UNION ALL
SELECT 'taxonomy_code_' || range, 'Healthcare Provider Taxonomy Code_' || range FROM range(1, 16)
UNION ALL
SELECT 'taxonomy_switch_' || range, 'Healthcare Provider Primary Taxonomy Switch_' || range
FROM range(1, 16)
