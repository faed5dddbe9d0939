-- Each call once, with the id it names, the faults of its body, and the note it would store.
raw_calls AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(id_text, '[0-9]{1,18}') THEN nullif(id_text::BIGINT, 0) END AS id,
           CASE WHEN json_valid(payload)
                THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM note_calls
),
last_values AS (
    SELECT call_id, entry.key AS field,
           CASE entry.type WHEN 'VARCHAR' THEN entry.value ->> '$'
                WHEN 'BOOLEAN' THEN CASE WHEN entry.value::BOOLEAN THEN 'True' ELSE 'False' END END AS content
    FROM raw_calls, json_each(body) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY call_id, entry.key)
),
bodies AS (
    SELECT call_id, max(content) FILTER (field = 'title') AS title,
           max(content) FILTER (field = 'description') AS description,
           CASE WHEN bool_or(field = 'completed') THEN max(content) FILTER (field = 'completed')
                ELSE 'False' END AS completed
    FROM raw_calls LEFT JOIN last_values USING (call_id)
    GROUP BY call_id
),
calls AS (
    SELECT *, strftime(make_timestamp(epoch_us(called_at)), '%Y-%m-%d %H:%M') AS created_date,
           CASE WHEN body IS NULL THEN ['payload'] ELSE list_filter([
               CASE WHEN length(title) BETWEEN 3 AND 50 THEN NULL ELSE 'title' END,
               CASE WHEN length(description) BETWEEN 3 AND 50 THEN NULL ELSE 'description' END,
               CASE WHEN length(completed) <= 8 THEN NULL ELSE 'completed' END
           ], lambda f: f IS NOT NULL) END AS errors,
           len(errors) = 0 AS valid_body
    FROM raw_calls JOIN bodies USING (call_id)
)
