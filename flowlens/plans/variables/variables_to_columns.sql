SELECT task_id,
       max(value) FILTER (name = 'taskType') AS task_type,
       max(value) FILTER (name = 'requestId') AS request_id,
       max(value) FILTER (name = 'facilityId') AS facility_id,
       max(value) FILTER (name = 'partyId') AS party_id,
       max(value) FILTER (name = 'overview') AS overview,
       max(value) FILTER (name = 'decision') AS decision
FROM {{variables/latest_task_variables}}
WHERE name IN ('taskType', 'requestId', 'facilityId', 'partyId', 'overview', 'decision')
GROUP BY task_id
