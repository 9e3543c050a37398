WITH plan AS (
    SELECT * EXCLUDE (kind, matches),
           CASE WHEN trim(deployed_version, ' ') = '' THEN 'deploy'
                WHEN translate(trim(deployed_version, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                     = translate(trim(wanted_version, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                THEN 'replace'
                ELSE 'upgrade' END AS action,
           artifact_id || '_' || wanted_version AS container_id,
           CASE WHEN action = 'upgrade' THEN artifact_id || '_' || deployed_version END AS old_container_id
    FROM {{inventory/wanted_releases}}
    WHERE kind = 'controller'
)
SELECT *, EXISTS (FROM process_instance p WHERE p.active AND p.container_id = plan.old_container_id) AS blocked
FROM plan
