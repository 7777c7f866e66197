"""A small labelled dataset for bootstrapping a PII tagger until you have your own labels.

Lines are generated from templates, and all names and numbers are synthetic. Words are random letters,
so a tagger can only learn token shapes and cue words. Half of the lines contain only hard negatives or noise.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: # is a digit, ^ is an uppercase letter, <w>, <W> and <WW> are words in lower, title
# and upper case, and <one|other> is a random choice.
_DATE_TEMPLATES = [
    "##/##/####",
    "##.##.####",
    "####-##-##",
    "#/##/##",
    "<#|##> <W> ####",
    "<W> <#|##>, ####",
    "##. <W> ####",
]
_VALUE_TEMPLATES = {
    "email": [
        "<w>@<w>.<w>",
        "<w>.<w>@<w>.<w>",
        "<w><.|_|>##@<w><#|>.<w>.<w>",
        "<W>.<W>@<w>-<w>.<w>",
        "<WW>@<WW>.<WW>",
    ],
    "ip": ["<##|###>.<#|##|###>.<#|##|###>.<#|##|###>"],
    "card": [
        "#### #### #### ####",
        "####-####-####-####",
        "################",
        "#### ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
    ],
    "phone/plain": [
        "##########",
        "### ### ####",
        "## ## ## ## ##",
        "####/######",
        "###-####",
        "### ### ###",
    ],
    "name": [
        "<W> <W>",
        "<W> <W>",
        "<W>",
        "<W> <W> <W>",
        "<W> <W>-<W>",
        "<W> ^. <W>",
        "<W> ^'<W>",
    ],
    "address": [
        "<#|##|###|####> <W> <Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way>",
        "<##|###> <W> <W> <Street|Avenue|Road|Drive>",
        "<##|###> <W> <Street|Avenue|Road>, <W>, ^^ #####",
        "<W> <Straße|Weg|Platz|Allee> <#|##>, ##### <W>",
        "<#|##> <rue|chemin|quai> <W> <W>, ##### <W>",
        "<Calle|Avenida|Paseo> <W> <#|##>, ##### <W>",
    ],
    "birth_date": _DATE_TEMPLATES,
    "id_number": ["###-##-####"],
    "id_number/plain": ["#########", "^########", "^^#######", "########^"],
    "account": [
        "^^####################",
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
    ],
}
# Cue text that precedes each kind of value. With an empty cue, the value must be recognized by its format alone.
_CUE_TEMPLATES = {
    "email": ["", "<W>: "],
    "ip": ["", "<w> "],
    "card": ["<card|Card|Visa|Karte|carte|tarjeta><|:| number| no.| number is> "],
    "phone": ["", "", "<Phone|Tel|Fax|call><:|.|> "],
    "phone/plain": [
        "<Phone|phone|Tel|Tel.|Mobile|Telefon|téléphone|teléfono><:|| number| is> ",
        "call <w> <at|on> ",
    ],
    "name": [
        "<Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme><.|> ",
        "<Herr|Frau|Monsieur|Madame|señor|señora> ",
        "<Dear|Liebe|Lieber|Cher|named|llamo|heiße> ",
        "<Name|name|Author|Nom|Nombre|Signed>: ",
        "<name is|Name ist|nom est|nombre es|Sincerely,|regards,> ",
        "Dear <Mr|Ms|Dr>. ",
    ],
    "address": [
        "",
        "<Address|Adresse|Dirección>: ",
        "<lives at|ship to|wohnt in|habite|vive en> ",
    ],
    "birth_date": [
        "<born|Born|born on|geboren am|née le|nacido el> ",
        "<DOB|Date of birth|Birthday|Geburtsdatum><:|> ",
    ],
    "id_number": ["", "SSN<:|| is> "],
    "id_number/plain": [
        "<SSN|Passport|passport|Reisepass|passeport|DNI><:|| number| no.> "
    ],
    "account": ["", "<IBAN|account|Konto|compte|cuenta><:|> "],
}
_NON_PII_TEMPLATES = [
    *(f"<Published|updated|due|am|on|<W>><:|> {date}" for date in _DATE_TEMPLATES),
    "<v|>#.<#|##><|.#|.##|.#.#>",
    "<Order|invoice|ISBN|<w>|<W>><|:| number| no.> "
    "<######|#########|##########|#############|^########|###-#-##-######-#>",
    *("#" * length for length in (1, 2, 3, 4, 5, 7, 9, 10, 12, 15, 16, 16, 16, 19, 24)),
    "<$|€|><#,###|##>.## <w>",
    "#### #### ####<| ####>",
    "<####-####|##-##|###-###|##:##|##%|(####)|(#)|+##>",
    "<#|##|###|####> <W><| <W>| <W> <W>>",
    *(" ".join(["<W><|||,>"] * length) for length in (2, 3, 5, 12, 24)),
    "<WW><|!!> <WW><|!!> <WW>",
    "<W> <w> ^^ ^^-^^ #.#",
    "<w>=<#<w>##<w>###<w>|^^^^##^#^^^###^^^#^>",
    "<http|https>://<w>.<w>.<w>/<w>/####",
    "@<w>",
    "<name|call|born|card|account|address|miss|dear|cher|ring|named|lives> <w>",
    "<w> <name|call|card|account|address|miss|cher|dr>. <W> <w>",
    "<W> <st|way|drive|road|rue|weg><|.|,> <<w>|<W>>",
    "<St|Way|Drive|Rue|Name|Miss|Cher|Call> <w>",
    "<is|was|at|on|in|to|le|en> <W><| <W>|, <W>>",
]
_PREFIX_TEMPLATES = [
    "",
    "<W> <w> ",
    "<w>, <<w>|to|in> ",
    "<w> <w>. ",
    "<w>. <W> ",
    "<w> | ",
]
_SUFFIX_TEMPLATES = [
    "",
    ".",
    " <w> <<w>|<W>|^>.",
    ", <w> <w>",
    ". <W> <w>",
    " <<w>|at|in> <w>",
    " | <w>",
]
_NOISE_TEMPLATE = "<<w>|<w>|<W>|<W>|<W>|<WW>|^|#|##|<Is|IN|To|was|St|ST|Way>>"


def generate_training_examples(
    spark: SparkSession, n_lines: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` columns for ``Tagger.fit``. Change ``seed`` to get different examples."""
    rng = random.Random(seed)
    lines = pa.Table.from_pylist(
        [_generate_line(rng, personal=line_no % 2 == 0) for line_no in range(n_lines)]
    )
    return spark.createDataFrame(
        lines,
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def _generate_line(rng: random.Random, personal: bool) -> dict:
    prefix, suffix = (
        _fill_template(rng, rng.choice(templates))
        for templates in (_PREFIX_TEMPLATES, _SUFFIX_TEMPLATES)
    )
    if not personal:
        non_pii_text = (
            _generate_noise(rng)
            if rng.random() < 0.25
            else _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        )
        return {"text": prefix + non_pii_text + suffix, "spans": []}
    (pii_type,) = rng.choices(
        list(_VALUE_TEMPLATES),
        [
            len(_VALUE_TEMPLATES[pii_type]) + len(_CUE_TEMPLATES[pii_type])
            for pii_type in _VALUE_TEMPLATES
        ],
    )
    prefix += _fill_template(rng, rng.choice(_CUE_TEMPLATES[pii_type]))
    value = _fill_template(rng, rng.choice(_VALUE_TEMPLATES[pii_type]))
    span = {
        "kind": pii_type.partition("/")[0],
        "start": len(prefix),
        "end": len(prefix + value),
    }
    return {"text": prefix + value + suffix, "spans": [span]}


def _generate_noise(rng: random.Random) -> str:
    """Generate random tokens and punctuation, with repetition, to mimic lists, menus and spam."""
    punctuation = rng.sample(string.punctuation + "—", 3)
    separators = ["", "", ",", ".", *(char * rng.randint(1, 3) for char in punctuation)]
    words = [
        _fill_template(rng, _NOISE_TEMPLATE) + rng.choice(separators)
        for _ in range(rng.randint(1, 6))
    ]
    return " ".join(rng.choices(words, k=rng.randint(3, 12)))


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return {"w": word, "W": word.title(), "WW": word.upper()}.get(
            match[1]
        ) or rng.choice(match[1].split("|"))

    while "<" in template:
        template = re.sub("<([^<>]*)>", expand_placeholder, template)
    return re.sub(
        r"[#^]",
        lambda match: rng.choice(
            string.digits if match[0] == "#" else string.ascii_uppercase
        ),
        template,
    )
