WITH latest AS (
    SELECT * EXCLUDE (saved_at) FROM @edition_prices WHERE saved_at = (SELECT max(saved_at) FROM price_lists)
)
SELECT * FROM latest
UNION ALL
SELECT * FROM model_pricing WHERE NOT EXISTS (FROM latest)
