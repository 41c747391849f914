-- The records of the event topics that hold a valid event.
SELECT * FROM {{records}}, {{event_fields}} WHERE on_event_topic AND flaw IS NULL
