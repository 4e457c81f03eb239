-- uses: closed_rollups
SELECT *, @json_message AS message, @rollup_line AS line FROM closed_rollups
