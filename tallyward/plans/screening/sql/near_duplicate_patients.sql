-- DuckDB's levenshtein counts bytes, so the one edit is sought at every code point instead.
WITH named AS (
    SELECT id, external_id, date_of_birth,
        lower(regexp_replace(first_name, ${edge_white_space}, '', 'g')) || ' '
            || lower(regexp_replace(last_name, ${edge_white_space}, '', 'g')) AS name
    FROM nf3_patients WHERE date_of_birth <> DATE '1900-01-01'
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.name AS one, b.name AS other
    FROM named a JOIN named b USING (date_of_birth)
    WHERE a.id < b.id AND a.external_id <> b.external_id
)
SELECT id_a, id_b, CAST(one <> other AS INTEGER) AS distance
FROM pairs
WHERE list_bool_or(list_transform(range(length(one) + 1), lambda same:
    left(one, same) = left(other, same) AND (
        substr(one, same + 2) IN (substr(other, same + 1), substr(other, same + 2))
        OR substr(one, same + 1) = substr(other, same + 2))))
