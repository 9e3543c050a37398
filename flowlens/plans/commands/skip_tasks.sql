WITH decided AS (
    SELECT *, CASE WHEN status IN ('Ready', 'Started')
                   THEN min(seq) FILTER (refusal IS NULL) OVER (PARTITION BY task_id) END AS accepted_seq
    FROM {{commands/screened_commands}}
    WHERE action = 'skip'
)
SELECT seq, task_id, coalesce(refusal, if(seq = accepted_seq, 'ok', 'bad_status')) AS outcome,
       CASE WHEN refusal = 'not_found' THEN NULL WHEN seq >= accepted_seq THEN 'Skipped' ELSE status END AS new_status,
       CASE outcome WHEN 'ok' THEN 201 WHEN 'not_found' THEN 404 ELSE 500 END AS http_status
FROM decided
