SELECT row_number() OVER (ORDER BY actual_owner_id DESC NULLS LAST, id) - 1 AS row_no, * FROM task
