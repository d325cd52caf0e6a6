"""Starter training sets, so that the classifiers work before a team has labelled data of its own.

All data is synthetic, generated from short word lists with a fixed seed. Any resemblance to a real
site or credential is coincidental.
"""

# Common English words from source code and websites, followed by German, French and Spanish words.
COMMON_WORDS = """
    about account address archive article author blog book buffer build cache calendar category
    check children city client column community config connection contact content count data default
    document download error event exception factory family field file format garden global guide
    handler health help history home image index input item journal key language length library list
    local manager market message method model museum music name network news number object open
    option other output page people photo product project public quality query question reader
    recipe report request research response result school science search server service session size
    source sport state stream string student support system table team thing thread through time
    travel type university update user value version view weather when window with world
    arbeit bericht freiheit gemeinde geschichte nachricht schule sicherheit verwaltung wetter
    wissenschaft zeitung
    aujourdhui beaucoup bureau chaque histoire nouveau nouvelle ouvrage recherche travaux voiture
    ayuntamiento biblioteca ciudad desarrollo escuela gobierno noticias pueblo trabajo viaje
""".split()
