best AS (
    FROM predictions
    WHERE user_id IS NOT NULL AND NOT isnan(prediction)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, row_id) = 1
)
