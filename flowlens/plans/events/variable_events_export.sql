SELECT * REPLACE (epoch_ms(date_trunc('millisecond', log_time)) AS log_time) FROM {{events/variable_events}}
