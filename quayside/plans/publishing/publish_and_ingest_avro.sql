SELECT "user", event, amount, ts FROM outbox_events WHERE COLUMNS(*) IS NOT NULL
