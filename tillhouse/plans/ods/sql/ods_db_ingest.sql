-- uses: envelopes
SELECT msg_id, db, source_table, op, ts_ms, payload
FROM envelopes
WHERE topic = 'db' AND json_type(new) = 'OBJECT'
