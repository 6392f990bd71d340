"""Catalogue metadata: column roles, valid ranges and manually verified corrections."""

SEED = 42

# Cluster counts (k) evaluated in every parameter sweep.
K_SWEEP_VALUES = tuple(range(2, 11))

# Natural key of a song; the ``id`` column alone does not identify one.
SONG_KEY_COLUMNS = ("name_artist", "title")

# Numeric clustering features, in feature vector order.
NUMERIC_FEATURES = tuple("""
    stats_pageviews n_sentences n_tokens swear_it swear_en tokens_per_sent char_per_tok
    lexical_density avg_token_per_clause bpm centroid rolloff flux rms zcr flatness
    spectral_complexity pitch loudness duration_ms modified_popularity
    """.split())
CATEGORICAL_FEATURES = ("language",)
BOOLEAN_FEATURES = ("explicit",)

# Names, identifiers, dates and free text, which are excluded from clustering.
UNUSED_IN_CLUSTERING = tuple("""
    id id_artist name_artist full_title title featured_artists primary_artist album
    swear_it_words swear_en_words year month day album_name album_release_date album_type
    disc_number track_number popularity album_image id_album lyrics
    """.split())

# Input features of the macro-zone models, in feature vector order.
MODEL_FEATURES = tuple("""
    swear_it swear_en year n_sentences n_tokens tokens_per_sent char_per_tok lexical_density
    avg_token_per_clause bpm centroid rolloff flux rms zcr flatness spectral_complexity pitch
    loudness duration_ms explicit
    """.split())

# Audited columns, grouped by expected data type.
AUDITED_TEXT_COLUMNS = tuple("""
    id id_artist name_artist full_title title featured_artists primary_artist language album
    swear_it_words swear_en_words
    """.split())
AUDITED_INTEGER_COLUMNS = tuple(
    "stats_pageviews swear_it swear_en year month day n_sentences n_tokens".split()
)
AUDITED_FLOAT_COLUMNS = ("tokens_per_sent",)

# Inclusive (min, max) bounds of plausible values; None means unbounded.
VALID_RANGES = {"stats_pageviews": (0, None), "year": (1973, 2025), "month": (1, 12)}

# Columns repaired by normalizing punctuation and by casting to integers, respectively.
PUNCTUATED_COLUMNS = ("full_title", "title", "featured_artists")
INTEGER_COLUMNS = ("stats_pageviews", "year", "month", "day", "n_sentences", "n_tokens")

ARTIST_DATE_COLUMNS = ("birth_date", "active_start", "active_end")

# Codes that the language detector incorrectly assigned to Italian tracks.
ITALIAN = "it"
MISDETECTED_ITALIAN = tuple(
    "pl da cs nl sr war eu no ia ca gl sco la eo rm et lt aa ro rw chr qu mt cy sq sw co".split()
)

# Per lexicon: the word list column, the count column, and the false positives (listed words
# that are harmless or belong to the other language).
SWEAR_LIST_COLUMNS = {"it": "swear_it_words", "en": "swear_en_words"}
SWEAR_COUNT_COLUMNS = {"it": "swear_it", "en": "swear_en"}
SWEAR_FALSE_POSITIVES = {
    "it": ("water", "blowjob", "jug", "toro", "fortuna", "zanzara", "granchio"),
    "en": ("bastardo",),
}

# The regions that make up each macro-zone.
ZONE_REGIONS = {
    "North": ("Lombardia", "Piemonte", "Veneto", "Liguria"),
    "Campania": ("Campania",),
    "Lazio": ("Lazio",),
    "Sardegna": ("Sardegna",),
    "Center": ("Toscana", "Emilia-Romagna", "Marche"),
    "South": ("Puglia", "Sicilia", "Calabria"),
}
