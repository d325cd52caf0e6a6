SELECT case_id, tipo_manifestacao FROM $trusted_layer
