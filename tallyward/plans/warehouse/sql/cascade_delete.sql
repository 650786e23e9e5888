SELECT * FROM nf3_visits
WHERE patient_id NOT IN (
        SELECT id FROM nf3_patients ANTI JOIN src_patients s ON s.patient_id = external_id)
    AND facility_id NOT IN (
        SELECT id FROM nf3_facilities ANTI JOIN src_facilities s ON s.facility_id = external_id)
