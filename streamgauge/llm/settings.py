"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgauge.llm.lexical_search import Bm25
from streamgauge.llm.licenses import LicenseNotice
from streamgauge.llm.mixing import MixtureConfig
from streamgauge.llm.repeats import BoilerplateConfig
from streamgauge.llm.url_filter import ALLOW, BLOCK, Rule

MIN_LANGUAGE_SCORE = 0.65

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Duplicated passages are often pasted into the middle of a line, so lines are hashed per clause.
# The first and last clauses may merge with surrounding text, so matching half of a 50-word passage is enough.
REPEAT_UNIT, MIN_REPEATED_WORDS = "clause", 25
# Shorter repeats are removed only as whole lines at this frequency. One- or two-word lines reach it by chance.
BOILERPLATE_CONFIG = BoilerplateConfig(min_repeats=10, min_words=3)

# Curated sources per domain. All other sources are treated as web text.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8"),
}

MIXTURE_CONFIG = MixtureConfig(
    weights={
        ("web",): 0.45,
        ("wiki",): 0.2,
        ("books",): 0.2,
        ("news",): 0.15,
        ("*", "en"): 3.0,
    },
    share=0.8,
    max_epochs=2,
    seed=7,
)

URL_RULES = (
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
)

SEARCH_SCORING = Bm25(k1_tenths=12, b_hundredths=25)
SEARCH_RESULTS = 20

# Licenses whose exact matches are counted separately. "cc by" is too short for fuzzy matching.
BASE_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license", 1),
)
# The base notices, plus other common license names and opening phrases that identify unnamed licenses.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("unlicense", "free and unencumbered software", 3),
)

# Embeddings are quantized to integers for whitening, using this scale (steps per unit) and zero point.
QUANTIZATION_STEPS = 64
QUANTIZATION_ZERO = 1_000_000
WHITENED_COMPONENTS = 32


def map_source_to_domain(source: Column) -> Column:
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(source.isin(*sources), name).otherwise(domain)
    return domain
