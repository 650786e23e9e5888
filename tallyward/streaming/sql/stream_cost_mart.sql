SELECT * EXCLUDE (facility_type_partition) FROM ${cost_by_type_patient}
