-- The changes that are not dated over a minute after their arrival, each with the number of its batch.
-- uses: changes
SELECT *, (SELECT count(*) FROM batch_cuts WHERE epoch_us(cut_at) <= arrived_us) AS batch
FROM changes
WHERE ts_ms <= arrived_us // 1000 + 60000
