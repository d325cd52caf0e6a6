SELECT * FROM $raw_layer
