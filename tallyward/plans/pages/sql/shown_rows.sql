-- The typed rows of the pages that have the right columns.
WITH texts AS (
    SELECT page_id,
        cells[(list_position(headers, 'Facility Type') - 1) * height + place] AS facility_type,
        cells[(list_position(headers, 'Visit Date') - 1) * height + place] AS day,
        cells[(list_position(headers, 'Average Time Spent') - 1) * height + place] AS minutes
    FROM (SELECT *, unnest(range(1, height)) AS place FROM ${page_cells} WHERE problem IS NULL)
)
SELECT page_id, facility_type,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' THEN TRY_CAST(day AS DATE) END
        AS visit_date,
    CASE WHEN regexp_full_match(minutes, '-?\d+(\.\d+)?') THEN CAST(minutes AS DOUBLE) END AS average
FROM texts
