SELECT lmk_key, delivery_id, make_timestamp(epoch_us(feed.received_at)) AS received_at,
       local_authority, lodgement_date, current_energy_efficiency, total_floor_area,
       make_timestamp(min(epoch_us(feed.received_at)) OVER same_key) AS first_received_at,
       count(DISTINCT delivery_id) OVER same_key AS n_deliveries
FROM certificate_feed feed
WINDOW same_key AS (PARTITION BY lmk_key)
QUALIFY row_number() OVER (PARTITION BY lmk_key ORDER BY feed.received_at DESC, delivery_id DESC) = 1
