-- uses: training_values
SELECT *, (row_number() OVER (ORDER BY pearson DESC NULLS LAST, feature))::INT AS place
FROM (
    SELECT col_name AS feature, CASE WHEN min(v) < max(v) AND min(label) < max(label) THEN corr(v, label) END AS pearson
    FROM training_values
    GROUP BY ALL
)
