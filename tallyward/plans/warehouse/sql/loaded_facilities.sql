-- The facilities after a load.
SELECT id, external_id, facility_name, facility_type FROM main.nf3_facilities
UNION ALL
SELECT greatest(0, (SELECT max(id) FROM main.nf3_facilities), (SELECT max(facility_id) FROM main.nf3_visits))
        + row_number() OVER (ORDER BY facility_id, facility_name, facility_type),
    facility_id, facility_name, facility_type
FROM ${valid_facilities}
WHERE facility_id NOT IN (SELECT external_id FROM main.nf3_facilities)
