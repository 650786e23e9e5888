-- The checks that all marts share. The statement that includes it defines
-- mart_rows (variant, first_key, second_key, measure) and own_checks (variant, check_name, violations).
WITH variants (variant) AS (VALUES ('correct'), ('as_shipped')),
balance AS (
    SELECT v.variant, count(*) FILTER (m.variant = v.variant) - count(*) FILTER (m.variant = 'correct')
        AS surplus
    FROM variants v LEFT JOIN mart_rows m ON m.variant IN (v.variant, 'correct')
    GROUP BY v.variant, first_key, second_key, measure
), compared AS (
    SELECT variant, CAST(abs(sum(surplus)) AS BIGINT) AS row_count,
        CAST(sum(abs(surplus)) AS BIGINT) AS accuracy
    FROM balance GROUP BY 1
), counted AS (
    SELECT v.variant,
        CAST(count(m.variant) = 0 AS BIGINT) AS not_empty,
        count(m.variant) FILTER (first_key IS NULL OR second_key IS NULL OR measure IS NULL) AS not_null,
        count(*) - count(DISTINCT {'first': first_key, 'second': second_key}) AS "unique",
        CAST(0 AS BIGINT) AS "partition",
        CAST(NULL AS BIGINT) AS required_columns
    FROM variants v LEFT JOIN mart_rows m ON m.variant = v.variant
    GROUP BY 1
), checks AS (
    SELECT variant, check_name, violations
    FROM (SELECT * FROM counted JOIN compared USING (variant))
    UNPIVOT INCLUDE NULLS (violations FOR check_name IN (
        not_empty, not_null, "unique", "partition", required_columns, row_count, accuracy))
    UNION ALL SELECT * FROM own_checks
)
SELECT variant, check_name,
    CASE WHEN violations = 0 THEN 'passed' WHEN violations > 0 THEN 'failed' ELSE 'skipped' END AS status,
    violations
FROM checks
