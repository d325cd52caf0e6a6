-- The trusted layer with each row's instant, as a UTC clock reading.
SELECT *, $stamp_instant AS ingested_at FROM $trusted_layer
