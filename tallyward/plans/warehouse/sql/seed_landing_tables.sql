SELECT *, offered_rows - landed_rows AS quarantined_rows
FROM (VALUES
    ('src_facilities', (SELECT count(*) FROM src_facilities), (SELECT count(*) FROM ${valid_facilities})),
    ('src_patients', (SELECT count(*) FROM src_patients), (SELECT count(*) FROM ${valid_patients})),
    ('src_visits', (SELECT count(*) FROM src_visits), (SELECT count(*) FROM ${valid_visits}))
) counts (table_name, offered_rows, landed_rows)
