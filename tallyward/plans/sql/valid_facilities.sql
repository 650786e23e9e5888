-- The source facilities that meet the constraints.
SELECT * FROM src_facilities
WHERE facility_id IS NOT NULL AND address IS NOT NULL
    AND length(facility_name) <= 100 AND length(facility_type) <= 50
    AND length(city) <= 50 AND length(state) <= 50
