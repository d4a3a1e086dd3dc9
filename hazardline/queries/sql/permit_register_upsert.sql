WITH winners AS (
    FROM permit_updates
    WHERE permit_id IS NOT NULL AND change_type IN ('issue', 'amend', 'revoke')
    QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM work_permits ANTI JOIN winners USING (permit_id)
UNION ALL
SELECT permit_id, worker_id, zone_id, allowed_task, valid_from, valid_to, permit_status, update_id
FROM winners
WHERE change_type <> 'revoke'
