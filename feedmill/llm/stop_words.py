"""Stop words: the most common function words in each supported language."""

_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he i if in is it its not of on or she that the their "
    "there they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit "
    "nicht sich sie sind und von war wie zu",
    "fr": "au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas pour que qui se "
    "son sont sur un une à",
    "es": "a al como con de del el en es esta la las le lo los más no o para pero por que se su sus un una y",
}

STOP_WORDS = frozenset(" ".join(_BY_LANGUAGE.values()).split())
