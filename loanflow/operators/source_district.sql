-- District of each dated application's source channel.
SELECT a.app_id, a.source_channel_id, c.name AS district
FROM app_dates a LEFT JOIN code_list c ON c.code_set = 'channel' AND c.code_id = a.source_channel_id
WHERE a.source_channel_id IS NOT NULL
