SELECT * FROM {{first_copies(landed_events)}}
