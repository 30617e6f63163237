-- The quality log with its times in UTC, whatever the connection's time zone.
SELECT * REPLACE (make_timestamp(epoch_us(executed_at)) AS executed_at) FROM quality_log
