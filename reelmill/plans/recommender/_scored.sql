scored AS (
    SELECT *, prediction::DOUBLE - rating::DOUBLE AS miss
    FROM predictions WHERE isfinite(rating) AND isfinite(prediction)
)
