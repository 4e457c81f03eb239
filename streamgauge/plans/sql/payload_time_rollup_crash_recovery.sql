-- uses: closed_rollups
SELECT DISTINCT unnest(['topic', 'console']) AS sink, device_id, reading_count, temperature_list, humidity_list FROM closed_rollups
