-- The daily marts as a full rebuild from the loaded layer gives them.
WITH nf3_facilities AS MATERIALIZED ${loaded_facilities}, nf3_visits AS MATERIALIZED ${loaded_visits}
SELECT *, partition_value IN (SELECT strftime(visit_timestamp, '%Y-%m') FROM nf3_visits WHERE id IS NULL)
    AS republished
FROM ${publish_marts}
WHERE mart <> 'cost_by_type_patient'
