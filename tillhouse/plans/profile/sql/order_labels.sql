-- uses: labelled_order_changes, current_rows
SELECT * EXCLUDE (msg_id, ts_ms) FROM labelled_order_changes WHERE msg_id IN (SELECT msg_id FROM current_rows)
