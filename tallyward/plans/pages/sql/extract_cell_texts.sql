-- A stretch runs from one start or end tag of a text element up to the next.
WITH marked AS (
    SELECT *, count(*) FILTER (tag IN ('text', '/text')) OVER (PARTITION BY page_id ORDER BY place) AS stretch
    FROM ${page_tokens}
), stretches AS (
    SELECT page_id, stretch, arg_min(tag, place) AS tag, arg_min(token, place) AS opener,
        string_agg(shown, '' ORDER BY place) AS content
    FROM marked GROUP BY ALL
), closed AS (
    SELECT * FROM stretches QUALIFY lead(tag) OVER (PARTITION BY page_id ORDER BY stretch) = '/text'
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY stretch) AS INTEGER) AS cell_no,
    regexp_replace(content, ${edge_white_space}, '', 'g') AS cell_text
FROM closed
WHERE tag = 'text'
    AND list_contains(
        regexp_split_to_array(regexp_extract(opener, '\sclass="([^"]*)"', 1), '\s+'), 'cell-text'
    )
