SELECT * FROM clean_web_events
WHERE seq IN (SELECT seq FROM validate_web_events WHERE reject_reason IS NULL)
