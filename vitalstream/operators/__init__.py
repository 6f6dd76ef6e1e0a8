"""DataFrame operators: copy and redelivery removal, per-key state, ordered scans, change application, global order, the health model."""
