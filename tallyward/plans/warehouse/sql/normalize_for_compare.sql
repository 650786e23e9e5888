SELECT record_id, patient_id, facility_id,
    regexp_replace(visit_timestamp, ${edge_white_space}, '', 'g') AS visit_timestamp,
    regexp_replace(treatment_cost, ${edge_white_space}, '', 'g') AS treatment_cost,
    regexp_replace(duration_minutes, ${edge_white_space}, '', 'g') AS duration_minutes,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM visit_feed
