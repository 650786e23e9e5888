WITH RECURSIVE records AS (
    SELECT DISTINCT patient_id, nullif(date_of_birth, DATE '1900-01-01') AS born,
        nullif(lower(regexp_replace(first_name, ${edge_white_space}, '', 'g')), '') AS first_name,
        nullif(lower(regexp_replace(last_name, ${edge_white_space}, '', 'g')), '') AS last_name,
        nullif(lower(regexp_replace(address, ${edge_white_space}, '', 'g')), '') AS address
    FROM src_patients WHERE patient_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
    FROM records a JOIN records b USING (born)
    WHERE (a.first_name = b.first_name AND a.last_name = b.last_name) OR a.address = b.address
), reach (patient_id, member) AS (
    SELECT patient_id, patient_id FROM records
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = member
)
SELECT patient_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
