SELECT * FROM {{events/variable_events}}
