-- The well-formed messages of the change feed.
-- uses: envelopes
SELECT *, fields ->> 'id' AS id, fields ->> 'order_id' AS order_id
FROM envelopes
WHERE topic = 'db' AND is_change
