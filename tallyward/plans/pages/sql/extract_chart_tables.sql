WITH tokens AS MATERIALIZED ${page_tokens},
starts AS (
    SELECT page_id, min(place) AS first_place FROM tokens
    WHERE tag = 'table' AND regexp_matches(token, '\sid="chart-data-table"') GROUP BY 1
), inside AS (
    SELECT *,
        count(*) FILTER (tag IN ('tr', '/tr')) OVER page AS row_stretch,
        count(*) FILTER (tag IN ('tr', '/tr', 'td', '/td')) OVER page AS stretch
    FROM tokens JOIN starts USING (page_id)
    WHERE place > first_place
    WINDOW page AS (PARTITION BY page_id ORDER BY place)
    QUALIFY count(*) FILTER (tag = '/table') OVER page = 0
), stretches AS (
    SELECT page_id, row_stretch, stretch, arg_min(tag, place) AS first_tag,
        lead(first_tag) OVER (PARTITION BY page_id ORDER BY stretch) AS next_tag,
        regexp_replace(string_agg(shown, '' ORDER BY place), ${edge_white_space}, '', 'g') AS content
    FROM inside GROUP BY page_id, row_stretch, stretch
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY row_stretch) AS INTEGER) AS row_no,
    coalesce(list(content ORDER BY stretch) FILTER (first_tag = 'td' AND next_tag = '/td'), []) AS cells
FROM stretches
GROUP BY page_id, row_stretch
HAVING arg_min(first_tag, stretch) = 'tr' AND bool_or(next_tag = '/tr')
