"""Stopwords for English, German, French and Spanish."""

_STOPWORDS_BY_LANGUAGE = {
    "en": """a an and are as at be been but by can did do does for from had has have in is it not
        of on or that the there this to was were will with""",
    "de": """als auch auf das dem den der des die ein eine einen für hat im in ist mit nicht sich
        sind und von war wird zu""",
    "fr": "au aux avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

STOPWORDS = frozenset(
    word for words in _STOPWORDS_BY_LANGUAGE.values() for word in words.split()
)
