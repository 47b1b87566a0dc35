-- Every app log message with its payload as JSON, or null if the payload is no JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
FROM topic_log
