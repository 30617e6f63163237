SELECT row_number() OVER (
        ORDER BY failed_pct DESC NULLS LAST, entity, domain, check_name, check_category, description NULLS LAST
    )::INT AS position,
    entity, domain, status, check_name, check_category, failed_pct, description
FROM quality_log WHERE status = 'FAIL' QUALIFY position <= 20
