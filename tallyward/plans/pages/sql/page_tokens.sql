-- Each page without its comments, cut into tags and the decoded text between them.
WITH cut AS (
    SELECT page_id, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'), '<(?:[^>"]|"[^"]*")*>|[^<]+') AS tokens
    FROM report_pages
), tokens AS (
    SELECT page_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM cut
)
SELECT *, regexp_extract(token, '^<(/?[^\s/>]+)', 1) AS tag,
    if(starts_with(token, '<'), '', replace(replace(replace(replace(
        token, '&lt;', '<'), '&gt;', '>'), '&nbsp;', chr(160)), '&amp;', '&')) AS shown
FROM tokens
