SELECT position, nome_orgao, cases FROM $agency_concentration WHERE position <= 10
