-- Each message with its payload as text, if that is a complete JSON object.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
FROM (SELECT *, try(decode(payload)) AS text FROM subscription_messages)
