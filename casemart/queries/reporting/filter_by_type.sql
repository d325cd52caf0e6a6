SELECT * FROM $denormalize_star WHERE tipo_manifestacao = 'Elogio'
