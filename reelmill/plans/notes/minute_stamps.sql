SELECT DISTINCT call_id,
       strftime(called_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS server_stamp,
       strftime(called_at AT TIME ZONE 'Africa/Nairobi', '%Y-%m-%d %H:%M') AS default_stamp
FROM note_calls
