WITH changes AS (
    SELECT permit_id, changed_at, if(change_type = 'revoke', 'Revoked', permit_status) AS status
    FROM permit_updates
    WHERE permit_id IS NOT NULL AND change_type IN ('issue', 'amend', 'revoke')
    QUALIFY row_number() OVER (PARTITION BY permit_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    FROM changes
    WINDOW history AS (PARTITION BY permit_id ORDER BY changed_at)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT permit_id, (row_number() OVER history)::INT AS period_no, status,
       changed_at AS effective_from, lead(changed_at) OVER history AS effective_to
FROM openings
WINDOW history AS (PARTITION BY permit_id ORDER BY changed_at)
