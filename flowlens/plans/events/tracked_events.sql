-- Each event of the types that are reported with a business key, once.
SELECT DISTINCT ON (id) * FROM task_event WHERE type IN ('ACTIVATED', 'STARTED', 'COMPLETED', 'ABORTED')
